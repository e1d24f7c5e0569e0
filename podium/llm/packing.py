"""Packing tokenized documents into fixed-length training sequences.

Hierarchical residual packing: every partition fills sequences by best fit on
its own, nearly full ones are done, and the underfull ones are merged with
those of other partitions as items of the next round. Each round works on
fewer, so the last ones are small; a round whose tasks would hold too many is
spread over more tasks. Rounds end when one task has seen all that is left or
when merging no longer helps.

Texts are tokenized by their distinct words: a byte-level BPE vocabulary never
joins a word with the white space after it, so a word with the white space before
it always has the same token ids.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.known_words import KnownWords, take_spans
from podium.llm.word_hashes import give_back, take_rows, text_buffer
from podium.llm.work_tables import WorkTables

# Splits text into the units that byte-pair merges stay within; part of the vocabulary's format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# Text tokenized in one go.
SLICE_BYTES = 4 << 20
# Sequences one task merges, and how full one must be to be done early.
TASK_ITEMS = 100_000
FULL_SHARE = 0.998

ITEM = "struct<doc_id:{id},piece:int,start:bigint,length:bigint,ids_crc32:bigint>"


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str):
    """The byte-level BPE whose ranks are in the file ``vocabulary``, and each token's length in bytes."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )
    sizes = np.zeros(len(ranks) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    sizes[len(ranks)] = len(END_OF_TEXT)
    return encoding, sizes


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: before white space that follows something else.

    ``rows`` are the texts' offsets in ``data``; each text also starts a word.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    if len(data) > 3 and np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3]).any():
        # White space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
        wide = np.zeros(len(data), bool)
        wide[1:] = (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
        wide[2:] |= (data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81))
        wide[2:] |= (data[:-2] == 0xE1) & (data[1:-1] == 0x9A) | (data[:-2] == 0xE3) & (data[1:-1] == 0x80)
        cut[1:][wide] = False
    cut[rows] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def ends_in_space(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each span of ``data`` ends in white space."""
    last, second, third = (np.where(end - k >= start, data[np.maximum(end - k, 0)], 0) for k in (1, 2, 3))
    found = np.isin(last, [9, 10, 11, 12, 13, 32]) | (second == 0xC2) & np.isin(last, [0x85, 0xA0])
    general = (second == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF])) | (second == 0x81) & (last == 0x9F)
    found |= (third == 0xE2) & general | (third == 0xE1) & (second == 0x9A) & (last == 0x80)
    return found | (third == 0xE3) & (second == 0x80) & (last == 0x80)


def word_encoder(vocabulary: str):
    """A function from new words (spans of a buffer) to their token ids and each word's number of ids.

    Words that start with white space are joined into one text and told apart again by the length of
    their tokens. Others would run into the one before, and those that end in white space, as the last of a
    text may, into the one after, so those go one by one.
    """
    encoding, sizes = load_encoding(vocabulary)

    def encode(text: np.ndarray) -> np.ndarray:
        ids = encoding.encode(text.tobytes().decode(), allowed_special="all", disallowed_special=())
        return np.array(ids, np.uint32)

    def encode_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = np.isin(data[start], [9, 10, 11, 12, 13, 32]) & ~ends_in_space(data, start, end)
        text, bounds = take_spans(data, start[joined], end[joined])
        ids = encode(text)
        counts = np.zeros(len(start), np.int64)
        counts[joined] = np.diff(np.searchsorted(np.cumsum(sizes[ids]), bounds, "right"))
        parts, a = [], 0
        cuts = np.concatenate([[0], np.cumsum(counts)])
        for i in np.flatnonzero(~joined).tolist():
            alone = encode(data[start[i] : end[i]])
            parts += [ids[a : cuts[i]], alone]
            a, counts[i] = cuts[i], len(alone)
        return np.concatenate([*parts, ids[a:]]), counts

    return encode_words


def token_rows(texts: pa.Array, known: KnownWords) -> Iterator[np.ndarray]:
    """Each text's token ids in turn; a null text has none."""
    data, offsets = text_buffer(texts)
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        part, rows = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        start = word_starts(part, rows)
        end = np.append(start[1:], len(part))[: len(start)]
        ids, counts = known.ids(part, start, end)
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, rows)]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[a:b]
        i = j


def _pieces(vocabulary: str, capacity: int, separator: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(word_encoder(vocabulary))
        for batch in give_back(batches):
            row, piece, start, length, crc = columns = [], [], [], [], []
            for i, ids in enumerate(token_rows(batch["text"], known)):
                ids = np.append(ids, np.uint32(separator)).astype("<u4")
                stop = (len(ids) - 1) % capacity + 1
                at, number = 0, 0
                while at < len(ids):
                    for column, value in zip(columns, (i, number, at, stop - at, zlib.crc32(ids[at:stop].tobytes()))):
                        column.append(value)
                    at, stop, number = stop, stop + capacity, number + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row, pa.int64())),
                    "piece": pa.array(piece, pa.int32()),
                    **{n: pa.array(v, pa.int64()) for n, v in (("start", start), ("length", length), ("ids_crc32", crc))},
                }
            )

    return pieces


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each item, by best fit from the largest item down."""
    bins = np.zeros(len(sizes), np.int64)
    rooms: dict[int, list[int]] = {}
    open_rooms = count = 0  # bit r: some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        bins[i] = number
        if room > size:
            rooms.setdefault(room - size, []).append(number)
            open_rooms |= 1 << (room - size)
    return bins


def _merge(capacity: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        sizes, lists = table["fill"].to_numpy(), table["items"].chunk(0)
        first = lists.offsets.to_numpy().astype(np.int64)
        bins = best_fit(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        items, _ = take_rows(np.arange(first[-1]), first, order)
        counts = np.bincount(bins, np.diff(first)).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        merged = pa.ListArray.from_arrays(pa.array(offsets), lists.values.take(pa.array(items)))
        yield pa.record_batch({"fill": pa.array(np.bincount(bins, sizes).astype(np.int64)), "items": merged})

    return merge


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["items"]
        first = lists.offsets.to_numpy().astype(np.int64)
        items = lists.flatten()
        columns = dict(zip((f.name for f in items.type), items.flatten()))
        first = first - first[0]
        ends = np.concatenate([[0], np.cumsum(columns["length"].to_numpy())])
        sequence = np.repeat(batch["sequence_id"].to_numpy(), np.diff(first))
        offset = ends[:-1] - np.repeat(ends[first[:-1]], np.diff(first))
        yield pa.record_batch(columns | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})


def pack_documents(
    spark: SparkSession, docs: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``. A document is its token ids followed by
    ``separator``; a null or empty text is the separator alone. Only documents
    longer than a sequence are cut, so that every piece but the first is a full
    sequence. One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``. Rows that repeat a
    ``doc_id`` are packed each.
    """
    tables = WorkTables(spark, "packing")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(vocabulary, capacity, separator), schema)
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    rest = tables.save(pieces.select(F.col("length").alias("fill"), F.array(item).alias("items")))
    bins = f"fill long, items array<{ITEM.format(id=kind)}>"
    full, done = int(FULL_SHARE * capacity), []
    count = before = rest.where(F.col("fill") < capacity).count()
    done.append(rest.where(F.col("fill") >= capacity))
    rest = rest.where(F.col("fill") < capacity)
    while True:
        tasks = max(1, ceil(count / TASK_ITEMS))
        merged = tables.save(rest.repartition(tasks).mapInArrow(_merge(capacity), bins))
        count = merged.where(F.col("fill") < full).count()
        if tasks == 1 or count > 0.98 * before:
            done.append(merged)
            break
        done.append(merged.where(F.col("fill") >= full))
        rest, before = merged.where(F.col("fill") < full), count
    packed = done[0]
    for part in done[1:]:
        packed = packed.unionByName(part)
    numbered = packed.select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    return numbered.mapInArrow(_place, f"{schema}, sequence_id long, offset long")

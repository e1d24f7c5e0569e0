"""SentencePiece encoding and decoding by a Viterbi search over many words at once.

Text is cut where no piece of the vocabulary can cross, and each distinct
stretch is encoded once. Stretches of equal length advance together: at each
position all substrings that end there are hashed from prefix sums and looked up
among the sorted hashes of the pieces, and the best piece for each stretch is
kept with a pointer back. Bytes that no piece covers are written as byte pieces,
so decoding gives back every text exactly.

Vocabularies of the byte-pair kind come with merge ranks instead of
log-probabilities; ranks are turned into those by Zipf's law.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from podium.llm.known_words import KnownWords
from podium.llm.word_hashes import slices, take_rows, text_buffer

SLICE_BYTES = 4 << 20
# Pieces decoded at a time.
SLICE_PIECES = 1 << 17
# What a byte piece costs beyond the rarest piece.
BYTE_PENALTY = 2.0
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Pieces(NamedTuple):
    """A vocabulary: hashes of the pieces in order, with ids and scores, and what each id decodes to."""

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    likely: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_score: float
    lone: np.ndarray
    bytes: np.ndarray
    first: np.ndarray


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(
        np.concatenate([one, np.multiply.accumulate(np.full(n, base, np.uint64))]) for base in (BASE, pow(BASE, -1, 1 << 64))
    )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int64)


@lru_cache(maxsize=2)
def load_pieces(model: str) -> Pieces:
    """The vocabulary of the SentencePiece model file ``model``."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model)
    n = processor.get_piece_size()
    special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(n)]
    byte = [processor.is_byte(i) for i in range(n)]
    texts = [b"" if special[i] else bytes([int(processor.id_to_piece(i)[3:5], 16)]) if byte[i] else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
    scores = np.array([processor.get_score(i) for i in range(n)])
    plain = np.array([i for i in range(n) if texts[i] and not byte[i]])
    if (scores[plain] == np.floor(scores[plain])).all():
        ranks = np.clip(-scores, 1, n)
        scores = -np.log(ranks) - np.log(np.log(len(plain)))
    power, _ = _powers(max(map(len, texts)))
    hashes = np.array([(_CODES[list(texts[i])] * power[: len(texts[i])]).sum() for i in plain], np.uint64)
    order = np.argsort(hashes)
    likely = np.zeros(1 << 22, bool)
    likely[_slots(hashes)] = True
    lone = np.ones(256, bool)
    for i in plain:
        if len(texts[i]) > 1:
            lone[list(texts[i])] = False
    byte_ids = np.zeros(256, np.int64)
    for i in np.flatnonzero(byte):
        byte_ids[texts[i][0]] = i
    return Pieces(
        hashes[order], plain[order], scores[plain][order], likely, max(len(texts[i]) for i in plain), byte_ids,
        float(scores[plain].min() - BYTE_PENALTY), lone,
        np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]),
    )


def viterbi(pieces: Pieces, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of equally long byte strings (one a row), in order, and each one's number of ids."""
    n, size = words.shape
    power, inverse = _powers(size)
    sums = np.zeros((n, size + 1), np.uint64)
    np.cumsum(_CODES[words] * power[:size], axis=1, out=sums[:, 1:])
    best = np.zeros((n, size + 1))
    back, chosen = np.zeros((n, size + 1), np.int32), np.zeros((n, size + 1), np.int64)
    rows = np.arange(n)
    for end in range(1, size + 1):
        low = max(0, end - pieces.longest)
        hashes = (sums[:, end, None] - sums[:, low:end]) * inverse[low:end]
        score = np.full(hashes.shape, -np.inf)
        piece = np.zeros(hashes.shape, np.int64)
        score[:, -1] = best[:, end - 1] + pieces.byte_score
        piece[:, -1] = pieces.byte_ids[words[:, end - 1]]
        r, c = np.nonzero(pieces.likely[_slots(hashes)])
        found = hashes[r, c]
        at = np.minimum(np.searchsorted(pieces.hashes, found), len(pieces.hashes) - 1)
        real = pieces.hashes[at] == found
        r, c, at = r[real], c[real], at[real]
        score[r, c] = best[r, low + c] + pieces.scores[at]
        piece[r, c] = pieces.ids[at]
        pick = score.argmax(1)
        best[:, end], back[:, end], chosen[:, end] = score[rows, pick], low + pick, piece[rows, pick]
    used = np.zeros((n, size + 1), bool)
    at = np.full(n, size)
    while (at > 0).any():
        live = np.flatnonzero(at > 0)
        used[live, at[live]] = True
        at[live] = back[live, at[live]]
    return chosen[used], used.sum(1)


def stretch_encoder(pieces: Pieces):
    """A function from spans of a buffer to their piece ids and each one's number of ids."""

    def encode(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = end - start
        counts, parts, owners = np.zeros(len(start), np.int64), [], []
        for size in np.unique(sizes).tolist():
            group = np.flatnonzero(sizes == size)
            rows = max(1, (1 << 20) // (size + 1))
            for part in (group[i : i + rows] for i in range(0, len(group), rows)):
                ids, counts[part] = viterbi(pieces, data[start[part, None] + np.arange(size)])
                parts.append(ids)
                owners.append(np.repeat(part, counts[part]))
        ids = np.concatenate(parts)
        return ids[np.argsort(np.concatenate(owners), kind="stable")].astype(np.uint32), counts

    return encode


def encode_texts(texts: pa.Array, pieces: Pieces, known: KnownWords) -> pa.Array:
    """Each text's piece ids. As SentencePiece does, a space is put before a text that isn't empty."""
    data, offsets = text_buffer(texts)
    counts, parts, i = [], [], 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        rows = offsets[i : j + 1] - offsets[i]
        filled = np.flatnonzero(np.diff(rows))
        part = np.insert(data[offsets[i] : offsets[j]], rows[filled], 32)
        rows = rows + np.concatenate([[0], np.cumsum(np.diff(rows) > 0)])
        lone = pieces.lone[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[1:-1] = (part[1:] == 32) & (part[:-1] != 32) | lone[1:] | lone[:-1]
        cut[rows] = True
        start = np.flatnonzero(cut[:-1])
        if len(start):
            ids, sizes = known.ids(part, start, np.append(start[1:], len(part)))
            parts.append(ids)
            counts.append(np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(start, rows)]))
        else:
            counts.append(np.zeros(j - i, np.int64))
        i = j
    total = np.concatenate([[0], *map(np.asarray, counts)]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(total), pa.array(np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.int32)))


def decode_texts(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The texts that the piece ids stand for; bytes that aren't valid UTF-8 become replacement characters."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    flat = ids.values.to_numpy()
    sizes = np.diff(pieces.first)[flat]
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    parts = (flat[i : min(i + SLICE_PIECES, offsets[-1])] for i in range(0, offsets[-1], SLICE_PIECES))
    data = b"".join(take_rows(pieces.bytes, pieces.first, part)[0].tobytes() for part in parts)
    return pa.array([data[a + 1 : b].decode(errors="replace") if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def _encode(model: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        known = KnownWords(stretch_encoder(pieces))
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "piece_ids": encode_texts(batch["text"], pieces, known)})

    return encode


def _decode(model: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": decode_texts(batch["piece_ids"], load_pieces(model))})

    return decode


def _round_trip(model: str):
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        known = KnownWords(stretch_encoder(pieces))
        for batch in slices(batches):
            ids = encode_texts(batch["text"], pieces, known)
            decoded = decode_texts(ids, pieces)
            same = pc.equal(decoded, pc.fill_null(batch["text"], "").cast(pa.string()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "piece_ids": ids, "text": decoded, "unchanged": same})

    return round_trip


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row; a null or empty text has no ids. Repeated rows each keep a row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode(model), f"doc_id {kind}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``piece_ids``; a text without ids is empty."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(_decode(model), f"doc_id {kind}, text string")


def round_trip_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, the ``text`` they decode to and whether it is ``unchanged``, for every row of ``docs``.

    A null text reads as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece_ids array<int>, text string, unchanged boolean"
    return docs.select("doc_id", "text").mapInArrow(_round_trip(model), schema)

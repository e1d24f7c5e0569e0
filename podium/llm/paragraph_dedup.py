"""Finding passages that repeat across documents, by MinHash banding of paragraphs.

A paragraph is a line of text, or several short ones in a row. Its five-word shingles are reduced to MinHash
values, which are combined in bands; paragraphs that agree in a band are
compared exactly and repeats are grouped by connected components. The bands
are tuned so that a pair at the threshold is almost never missed.

A passage may also be repeated in the middle of longer paragraphs. So running
text is covered by short windows that start at words chosen by content,
densely enough that any repeated passage of REPEATED_WORDS words holds one whole. A window has
a single band over all its words, since only exact repeats are wanted there.
Windows that match are then extended, word by word, to where the two texts part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.jaccard_groups import linked_texts
from podium.llm.likely_rows import split_by_ids
from podium.llm.word_hashes import STEP, Words, mix, shingles, slices, words_of
from podium.llm.work_tables import WorkTables

# Lines shorter than this are parts of a paragraph; a paragraph shorter than this is a stock line rather than a passage.
LEAST_WORDS = 25
WINDOW_WORDS = 25
# A repeat of this many words is found wherever it stands.
REPEATED_WORDS = 50
# A repeat goes on for fewer words than this beyond its first and last window.
MARGIN = REPEATED_WORDS - WINDOW_WORDS


def tune_bands(percent: int, recall: float = 0.995, rows: int = 4) -> int:
    """Bands of ``rows`` MinHash values needed to find a pair at the threshold with the given chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - (percent / 100) ** rows)))


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of the paragraphs, with the end of the last one added, and each one's text.

    Lines of fewer than LEAST_WORDS words that follow each other directly are one paragraph, however it is wrapped.
    """
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.start)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    heads = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    short = np.diff(np.append(heads, len(line))) < LEAST_WORDS
    goes_on = short[1:] & short[:-1] & (np.diff(line[heads]) == 1) & (np.diff(row[heads]) == 0)
    heads = heads[np.concatenate([[True], ~goes_on])[: len(heads)]]
    return np.append(heads, len(line)), row[heads]


def band_keys(hashes: np.ndarray, first: np.ndarray, width: int, bands: int, rows: int = 4) -> np.ndarray:
    """MinHash band keys: one row for each word run, one column for each band."""
    values, bounds = shingles(hashes, first, width)
    factors = np.random.default_rng(7).integers(1, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(first) - 1, bands), np.uint64)
    for k, factor in enumerate(factors):
        least = np.minimum.reduceat(values * factor, bounds[:-1])
        keys[:, k // rows] = keys[:, k // rows] * STEP + mix(least)
    return mix(keys + np.arange(bands, dtype=np.uint64))


def _slide(values: np.ndarray, width: int, better) -> np.ndarray:
    """``better`` over each run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = better(values[:-step], values[step:]), reach + step
    return values


def window_starts(hashes: np.ndarray) -> np.ndarray:
    """Words at which windows start: those with the least hash in some run of words around them."""
    run = REPEATED_WORDS - WINDOW_WORDS
    if len(hashes) < run:
        return np.zeros(0, np.int64)
    order = mix(hashes ^ STEP)
    least = _slide(order, run, np.minimum)
    edge = np.zeros(run - 1, np.uint64)
    return np.flatnonzero(_slide(np.concatenate([edge, least, edge]), run, np.maximum) == order)


PLACE = ("doc_id", "at", "size")


def _passage_keys(width: int, bands: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.multiply.accumulate(np.full(WINDOW_WORDS, STEP))
        for batch in slices(batches):
            ids, words = batch["doc_id"].to_numpy(), words_of(batch["text"])
            first, owner = paragraphs(words)
            long = np.flatnonzero(np.diff(first) >= LEAST_WORDS)
            sizes = np.diff(first)[long]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            held = words.hashes[np.arange(bounds[-1]) + np.repeat(first[long] - bounds[:-1], sizes)]
            keys = band_keys(held, bounds, width, bands) if len(long) else np.zeros((0, bands), np.uint64)
            start = window_starts(words.hashes)
            row = np.searchsorted(words.first, start, "right") - 1
            start, row = (x[start + WINDOW_WORDS <= words.first[row + 1]] for x in (start, row))
            whole = np.zeros(len(start), np.uint64)
            for k in range(WINDOW_WORDS):
                whole += words.hashes[start + k] * powers[k]
            key = np.concatenate([keys.ravel(), mix(whole)])
            row = np.concatenate([np.repeat(owner[long], bands), row])
            at = np.concatenate([np.repeat(first[long], bands), start]) - words.first[row]
            size = np.concatenate([np.repeat(sizes, bands), np.zeros(len(start), np.int64)])
            doc = ids[row]
            order = np.lexsort((at, doc, key))
            key, doc, at, size = key[order], doc[order], at[order], size[order]
            head = np.diff(key, prepend=~key[:1]) != 0
            lead = np.flatnonzero(head)[np.cumsum(head) - 1]
            yield pa.record_batch(
                {
                    "key": pa.array(key.view(np.int64)),
                    **{n: pa.array(v, t) for n, v, t in (("doc_id", doc, pa.int64()), ("at", at, pa.int32()), ("size", size, pa.int32()))},
                    **{
                        f"lead_{n}": pa.array(v[lead], t, mask=head)
                        for n, v, t in (("doc_id", doc, pa.int64()), ("at", at, pa.int32()), ("size", size, pa.int32()))
                    },
                }
            )

    return rows


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each row's ``passages``: the one at word ``at`` is ``size`` words long."""
    for batch in slices(batches):
        words, lists = words_of(batch["text"]), batch["passages"]
        items = lists.flatten()
        cluster, ids, at, size = (items.field(n) for n in ("cluster", "id", "at", "size"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        # Rows that repeat a doc_id with another text may be shorter.
        whole = at.to_numpy() + size.to_numpy() <= np.diff(words.first)[row]
        cluster, ids, at, size, row = *(c.filter(pa.array(whole)) for c in (cluster, ids, at, size)), row[whole]
        first = words.first[row] + at.to_numpy()
        start, end = words.start[first], words.end[first + size.to_numpy() - 1]
        texts = [words.data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist())]
        yield pa.record_batch({"cluster": cluster, "id": ids, "text": pa.array(texts, pa.string())})


def _margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short hashes of the words before or after each window of a row's ``ends``, the nearest first; 0 beyond the text."""
    steps = np.arange(MARGIN)
    for batch in slices(batches):
        words, lists = words_of(batch["text"]), batch["ends"]
        at, after = (lists.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("at", "after"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        # Rows that repeat a doc_id with another text may be shorter.
        whole = at + WINDOW_WORDS <= np.diff(words.first)[row]
        at, after, row = at[whole], after[whole], row[whole]
        place = (words.first[row] + at)[:, None] + np.where(after[:, None], WINDOW_WORDS + steps, -1 - steps)
        inside = (place >= words.first[row, None]) & (place < words.first[row + 1, None])
        near = np.where(inside, words.hashes[np.where(inside, place, 0)] | np.uint64(1), 0) if len(at) else np.zeros((0, MARGIN))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "at": pa.array(at, pa.int32()),
                "after": pa.array(after),
                "near": pa.array([n.tobytes() for n in near.astype(np.uint32)], pa.binary()),
            }
        )


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both places of each window at an end of a common stretch, with the words beyond it that are the same in both texts."""
    for batch in batches:
        own, lead = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, MARGIN) for c in ("own_near", "lead_near"))
        more = np.logical_and.accumulate((own == lead) & (own != 0), axis=1).sum(1)
        before = np.where(batch["after"].to_numpy(zero_copy_only=False), 0, more)
        for name, kept in (("own", False), ("lead", True)):
            at = pa.array(batch[f"{name}_at"].to_numpy() - before, pa.int32())
            size = pa.array(WINDOW_WORDS + more, pa.int32())
            yield pa.record_batch({"doc_id": batch[f"{name}_id"], "at": at, "size": size, "kept": pa.array([kept] * len(size))})


def _stretches(windows: DataFrame) -> DataFrame:
    """Matching windows that follow each other in both texts, joined: where the first and the last one start."""
    pairs = windows.select(*[F.col(f"{n}.{c}").alias(f"{n}_{k}") for n in ("own", "lead") for c, k in (("doc_id", "id"), ("at", "at"))])
    pairs = pairs.withColumn("shift", F.col("lead_at") - F.col("own_at"))
    along = Window.partitionBy("own_id", "lead_id", "shift").orderBy("own_at")
    apart = F.coalesce(F.col("own_at") > F.lag("own_at").over(along) + WINDOW_WORDS, F.lit(True)).cast("int")
    numbered = pairs.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(along))
    found = numbered.groupBy("own_id", "lead_id", "shift", "stretch").agg(F.min("own_at").alias("low"), F.max("own_at").alias("high"))
    return found.drop("stretch")


def _whole_repeats(tables: WorkTables, named: DataFrame, windows: DataFrame) -> DataFrame:
    """The full stretches that the texts of matching ``windows`` (``own``, ``lead``) have in common, in overlapping pieces."""
    joined = tables.save(_stretches(windows))
    ends = F.array(F.struct(F.col("low").alias("at"), F.lit(False).alias("after")), F.struct(F.col("high").alias("at"), F.lit(True).alias("after")))
    pairs = joined.select("own_id", "lead_id", "shift", F.inline(ends))
    pairs = pairs.select("own_id", "lead_id", F.col("at").alias("own_at"), (F.col("at") + F.col("shift")).alias("lead_at"), "after")
    places = pairs.select(F.col("own_id").alias("doc_id"), F.col("own_at").alias("at"), "after").unionByName(
        pairs.select(F.col("lead_id").alias("doc_id"), F.col("lead_at").alias("at"), "after")
    )
    wanted_ends = places.distinct().groupBy(F.col("doc_id").alias("ends_of")).agg(F.collect_list(F.struct("at", "after")).alias("ends"))
    likely, _ = split_by_ids(named, "doc_id", places.select("doc_id"))
    wanted = likely.join(wanted_ends, likely.doc_id == wanted_ends.ends_of).select("doc_id", "text", "ends")
    near = tables.save(wanted.mapInArrow(_margins, "doc_id long, at int, after boolean, near binary"))
    for name in ("own", "lead"):
        side = near.select(*[F.col(c).alias(f"{name}_{k}") for c, k in (("doc_id", "id"), ("at", "at"), ("near", "near"))], "after")
        pairs = pairs.join(side, [f"{name}_id", f"{name}_at", "after"])
    beyond = tables.save(pairs.mapInArrow(_extend, "doc_id long, at int, size int, kept boolean").distinct())
    tables.drop(near)
    size = (F.col("high") - F.col("low") + WINDOW_WORDS).alias("size")
    own = joined.select(F.col("own_id").alias("doc_id"), F.col("low").alias("at"), size, F.lit(False).alias("kept"))
    lead = joined.select(F.col("lead_id").alias("doc_id"), (F.col("low") + F.col("shift")).alias("at"), size, F.lit(True).alias("kept"))
    return beyond.unionByName(own).unionByName(lead).distinct()


def repeated_passages(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Passages that occur in more than one document: ``doc_id``, ``at``, ``size`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``. A passage is ``size`` words from word ``at``
    (from 0) of its document. Paragraphs of LEAST_WORDS words or more repeat each other when their
    sets of ``width``-word shingles have a Jaccard similarity of ``percent`` in a hundred or more;
    shorter stretches, when WINDOW_WORDS words in a row are the same; those reach as far as the texts agree. ``kept`` marks the first
    occurrence, by ``doc_id`` and place. Overlapping passages of one document are joined. Null and empty
    texts and rows without a ``doc_id`` have none.
    """
    tables = WorkTables(spark, "paragraphs")
    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "key long, doc_id long, at int, size int, lead_doc_id long, lead_at int, lead_size int"
    rows = named.mapInArrow(_passage_keys(width, tune_bands(percent)), schema)
    place, lead = F.struct(*PLACE), F.struct(*[F.col(f"lead_{c}").alias(c) for c in PLACE])
    key = F.when(F.col("size") == 0, F.col("key"))
    keyed = rows.where("lead_doc_id is null").select("key", "size", place.alias("own"))
    spread = keyed.select(key.alias("key"), "own", F.min("own").over(Window.partitionBy("key")).alias("lead"), F.lit(False).alias("tied"))
    tied = rows.where("lead_doc_id is not null").select(key.alias("key"), place.alias("own"), lead.alias("lead"), F.lit(True).alias("tied"))
    pairs = tables.save(spread.unionByName(tied).where("own != lead").distinct())

    # What leads a window in its slice of texts may itself repeat an earlier document.
    leads = pairs.where("own.size = 0 and not tied").select("key", F.col("own").alias("lead"), F.col("lead").alias("first"))
    windows = pairs.where("own.size = 0").join(leads, ["key", "lead"], "left").select("own", F.coalesce("first", "lead").alias("lead"))
    windows = tables.save(windows.where("own.doc_id != lead.doc_id").distinct())
    exact = _whole_repeats(tables, named, windows)
    tables.drop(windows)

    node = lambda c: F.xxhash64(f"{c}.doc_id", f"{c}.at")
    alike = pairs.where("own.size > 0").select(node("own").alias("a"), node("lead").alias("b"), "own", "lead")
    places = alike.select(F.col("a").alias("id"), "own.*").unionByName(alike.select(F.col("b").alias("id"), "lead.*")).distinct()
    groups = connected_components(spark, alike.select("a", "b"))
    clusters = groups.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    clusters = clusters.unionByName(groups.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct())
    passages = places.join(clusters, "id").groupBy("doc_id").agg(F.collect_list(F.struct("cluster", "id", "at", "size")).alias("passages"))
    likely, _ = split_by_ids(named, "doc_id", places.select("doc_id"))
    wanted = likely.join(passages, "doc_id").select("text", "passages")
    members = tables.save(wanted.mapInArrow(_cut_passages, "cluster long, id long, text string"))
    linked = connected_components(spark, linked_texts(members, width, percent))
    tables.drop(members)
    joined = linked.select(F.col("node").alias("id"), "component").unionByName(
        linked.select(F.col("component").alias("id"), "component").distinct()
    )
    held = places.join(joined, "id").select("component", place.alias("own"))
    first = held.groupBy("component").agg(F.min("own").alias("first"), F.max("own.doc_id").alias("last"))
    near = held.join(first, "component").where("first.doc_id != last").select("own.*", (F.col("own") == F.col("first")).alias("kept"))
    return _join_overlaps(exact.unionByName(near))


def _join_overlaps(passages: DataFrame) -> DataFrame:
    order = Window.partitionBy("doc_id", "kept").orderBy("at", "size")
    end = F.col("at") + F.col("size")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = passages.withColumn("new", F.coalesce((F.col("at") > reached).cast("int"), F.lit(1)))
    numbered = apart.withColumn("number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("doc_id", "kept", "number").agg(F.min("at").alias("at"), F.max(end).alias("end"))
    return joined.select("doc_id", "at", (F.col("end") - F.col("at")).alias("size"), "kept")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, texts = words_of(batch["text"]), batch["text"].to_pylist()
        for i, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                at, parts = int(words.offsets[i]), []
                for span in sorted(spans, key=lambda s: s["at"]):
                    a = int(words.first[i]) + span["at"]
                    if a + span["size"] > words.first[i + 1]:
                        continue
                    parts.append(words.data[at : words.start[a]].tobytes())
                    at = int(words.end[a + span["size"] - 1])
                texts[i] = b"".join([*parts, words.data[at : words.offsets[i + 1]].tobytes()]).decode()
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type)).drop_columns(["spans"])


def remove_repeats(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the passages that an earlier document already has.

    Documents that consist of such passages alone go; ``n_chars``, if there, follows the new text.
    """
    found = repeated_passages(spark, docs, width, percent).where("not kept")
    spans = found.groupBy(F.col("doc_id").alias("spans_of")).agg(F.collect_list(F.struct("at", "size")).alias("spans"))
    spans = WorkTables(spark, "paragraphs").save(spans)
    likely, others = split_by_ids(docs, "doc_id", spans)
    joined = likely.join(spans, likely.doc_id == spans.spans_of, "left").select(*[likely[c] for c in docs.columns], "spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", cut boolean"
    table = joined.withColumn("cut", F.col("spans").isNotNull()).mapInArrow(_remove, schema)
    table = table.where("not cut or text rlike '[^\\\\s]'")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        table = table.withColumn("n_chars", F.when(F.col("cut"), length).otherwise(F.col("n_chars")))
    return table.select(docs.columns).union(others)


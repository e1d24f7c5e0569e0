"""Joining near-identical documents by the Jaccard similarity of their word n-grams.

Partition-based pigeonhole index: a document's shingles are dealt by hash
into segments. Two sets at or above the threshold differ in at most H
shingles, where H follows from their sizes, so with more than H segments at
least one segment is the same in both. Sets are indexed by size band, since
H grows with size. For each band the cheaper of two allocations is taken:

* exact: H + 1 segments and half as many spare ones, one key each;
* one deletion: half as many segments, each entered whole and once more
  without each of its shingles, so that a segment may differ by one shingle.
  It costs more keys but rarely brings unlike documents together, which
  pays off for short texts that share stock phrases.

The spare segments also tell how many keys two similar documents share at
least, which rules out those that merely have a passage in common. The rest form
candidate groups, and those are compared exactly.

Documents with equal sets are linked by a hash of the set. One of them stands for all,
so however often a text occurs, it is compared with others once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.jaccard_groups import linked_texts
from podium.llm.likely_rows import split_by_ids
from podium.llm.word_hashes import distinct_per_row, mix, shingles, slices, take_rows, words_of
from podium.llm.work_tables import WorkTables

# Each size band ends at this multiple of the one before.
BAND_GROWTH = 1.25
# Cost of one chance meeting of unlike documents, in index keys, and the share
# of shingles such documents may have in common through stock phrases.
MEETING_COST = 5
STOCK_SHARE = 0.5


# Text indexed at a time. Its keys take several times as much memory.
KEYED_BYTES = 2 << 20
# Keeps a band's number and a count of keys in one integer of 32 bits.
NEED_RANGE = 1 << 22


class Band(NamedTuple):
    """How sets of up to ``cap`` shingles are indexed."""

    cap: int
    segments: int
    spare: int
    deletion: bool


def plan_band(cap: int, percent: int) -> Band:
    """The cheaper allocation for sets of at most ``cap`` shingles."""
    differing = (100 - percent) * 2 * cap // (100 + percent)
    if differing == 0:
        return Band(cap, 1, 0, False)
    typical = 0.8 * cap
    # Half as many again as needed, and enough to give up the empty segments of nearly any set.
    spare = (differing + 1) // 2
    while True:
        segments = differing + 1 + spare
        empty = segments * exp(-typical / segments)
        # At low thresholds no number may be enough; sets then keep the keys of their empty segments.
        if spare >= empty + 4 * sqrt(empty) or spare > 4 * cap:
            break
        # In steps that grow, since caps go far beyond any real document.
        spare += 1 + spare // 32
    each = typical / segments
    exact = segments + MEETING_COST * segments * STOCK_SHARE**each
    halves = (differing + 2) // 2
    each = typical / halves
    deletion = halves * (1 + each) + MEETING_COST * halves * STOCK_SHARE**each * (1 + each)
    return Band(cap, halves, 0, True) if deletion < exact else Band(cap, segments, spare, False)


@lru_cache(maxsize=8)
def plan_bands(percent: int) -> tuple[Band, ...]:
    """Bands for every set size up to 2^40."""
    caps, cap = [], 1
    while cap < 1 << 40:
        caps.append(cap)
        cap = max(cap + 1, int(cap * BAND_GROWTH))
    return tuple(plan_band(c, percent) for c in caps)


def _slot_sums(values: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
    """Sums modulo 2^64 by slot; both halves stay exact as doubles below 2^21 values a slot."""
    low = np.bincount(slots, (values & np.uint64(0xFFFFFFFF)).astype(float), n)
    high = np.bincount(slots, (values >> np.uint64(32)).astype(float), n)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def index_keys(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of the sets, each one's set, and its group: a band and how many of its keys a similar set shares."""
    bands = plan_bands(percent)
    caps = np.array([b.cap for b in bands])
    sizes = np.diff(first)
    home = np.searchsorted(caps, sizes)
    reach = np.searchsorted(caps, sizes * 100 // percent)
    keys, owners, groups = [], [], []
    for number in range(int(home.min(initial=0)), int(reach.max(initial=-1)) + 1):
        rows = np.flatnonzero((sizes > 0) & (home <= number) & (number <= reach))
        if not len(rows):
            continue
        band = bands[number]
        held, owner = take_rows(values, first, rows)
        n = len(rows) * band.segments
        slots = owner * band.segments + (held % np.uint64(band.segments)).astype(np.int64)
        sums = _slot_sums(held, slots, n)
        salt = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64(number << 32))
        salts = np.tile(salt, len(rows))
        if band.deletion:
            keys.append(mix(np.concatenate([sums + salts, sums[slots] - held + salts[slots]])))
            owners.append(rows[np.concatenate([np.arange(n) // band.segments, owner])])
            groups.append(np.full(len(owners[-1]), number * NEED_RANGE + 1))
            continue
        empty = np.bincount(slots, minlength=n).reshape(len(rows), -1) == 0
        # Up to `spare` equal segments can be given up, so empty ones are: they'd bring unlike sets together.
        missing = empty.sum(1)
        used = (~empty | (missing > band.spare)[:, None]).ravel()
        # A similar set may have written no keys for segments that are empty here.
        need = np.clip(band.spare + 1 - missing, 1, NEED_RANGE - 1)
        row = (np.arange(n) // band.segments)[used]
        keys.append(mix(sums + salts)[used])
        owners.append(rows[row])
        groups.append(number * NEED_RANGE + need[row])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(groups)


def set_sums(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over each distinct set that together tell it from all others; zeros for empty sets."""
    sums = np.zeros((2, len(first) - 1), np.uint64)
    filled = np.diff(first) > 0
    if filled.any():
        sums[:, filled] = [np.add.reduceat(v, first[:-1][filled]) for v in (values, mix(values))]
    return sums[0], sums[1]


def key_batch(ids: np.ndarray, values: np.ndarray, first: np.ndarray, percent: int) -> pa.RecordBatch:
    """Rows ``(key, id, group)`` for the distinct sets of a batch; equal ones are indexed under their smallest id."""
    order = np.argsort(ids, kind="stable")
    leads = order[np.unique(set_sums(values, first)[0][order], return_index=True)[1]]
    held, owner = take_rows(values, first, leads)
    keys, owners, groups = index_keys(held, np.searchsorted(owner, np.arange(len(leads) + 1)), percent)
    return pa.record_batch(
        {"key": pa.array(keys.view(np.int64)), "id": pa.array(ids[leads][owners], pa.int64()), "grouped": pa.array(groups, pa.int32())}
    )


def tie_by_key(keyed: DataFrame) -> DataFrame:
    """Edges ``id``, ``lead`` that connect documents sharing a key that could make them similar.

    Put every set's keys in one order, rare ones first. If similar sets share at least
    k keys, the first one they share comes before the last k - 1 of either set, so
    those needn't connect anything. They are the keys of widely shared passages.
    """
    by_key, by_set = Window.partitionBy("key"), Window.partitionBy("id", "grouped")
    shared = keyed.withColumn("n", F.count("*").over(by_key)).where("n > 1")
    # Counted from the end, so that one sort serves.
    place = F.row_number().over(by_set.orderBy(F.desc("n"), F.desc("key")))
    leading = shared.withColumn("place", place).where(F.col("place") >= F.col("grouped") % NEED_RANGE)
    return leading.select("id", F.min("id").over(by_key).alias("lead")).where("id != lead").distinct()


def _document_sums(width: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"])
            values, first = distinct_per_row(*shingles(words.hashes, words.first, width))
            one, two = (pa.array(x.view(np.int64)) for x in set_sums(values, first))
            yield pa.record_batch({"id": batch["id"], "one": one, "two": two}).filter(pa.array(np.diff(first) > 0))

    return sums


def equal_sets(sums: DataFrame) -> DataFrame:
    """``id``, ``lead`` and ``texts``: each document whose set an earlier one has, the first such one, and how many texts the id has.

    ``sums`` has one row per text and is read several times, so pass a saved table.
    """
    leads = sums.groupBy("one", "two").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").drop("last")
    texts = sums.groupBy("id").agg(F.count("*").alias("texts"))
    return sums.join(leads, ["one", "two"]).where("id > lead").select("id", "lead").distinct().join(texts, "id")


def _document_keys(width: int, percent: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, KEYED_BYTES):
            words = words_of(batch["text"])
            values, first = distinct_per_row(*shingles(words.hashes, words.first, width))
            yield key_batch(batch["id"].to_numpy(), values, first, percent)

    return keys


def _set_sizes(width: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"])
            _, first = distinct_per_row(*shingles(words.hashes, words.first, width))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(np.diff(first), pa.int64())})

    return sizes


def near_copy_components(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``node`` and ``component`` of the documents that have a near copy.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Two
    documents link when 100 * intersection >= ``percent`` * union of their
    sets of ``width``-word shingles. ``component`` is the smallest ``doc_id``
    reachable by links and has no row of its own. Null or empty texts and rows
    without a ``doc_id`` link with nothing; rows that repeat a ``doc_id`` count
    as one document with several texts.
    """
    tables = WorkTables(spark, "ngram_join")
    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    sums = tables.save(named.mapInArrow(_document_sums(width), "id long, one long, two long"))
    equal = tables.save(equal_sets(sums))
    tables.drop(sums)
    ties = tie_by_key(named.mapInArrow(_document_keys(width, percent), "key long, id long, grouped int"))
    groups = connected_components(spark, ties)
    leads = groups.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct()
    clusters = groups.select(F.col("node").alias("id"), F.col("component").alias("cluster")).unionByName(leads)
    # The first document with a set stands for the others. An id with several texts may have one that is no copy.
    clusters = clusters.join(equal.where("texts = 1").select("id"), "id", "left_anti")
    met = clusters.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1").select("cluster")
    clusters = tables.save(clusters.join(met, "cluster").select("id", "cluster"))
    likely, _ = split_by_ids(named, "id", clusters)
    members = tables.save(likely.join(clusters, "id").select("cluster", "id", "text"))
    links = linked_texts(members, width, percent).unionByName(equal.select(F.col("id").alias("a"), F.col("lead").alias("b")))
    found = connected_components(spark, links)
    for table in (members, clusters, equal):
        tables.drop(table)
    return found


def join_near_copies(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document that links with nothing is its own component; a row without a
    ``doc_id`` has none.
    """
    found = near_copy_components(spark, docs, width, percent)
    sizes = docs.select("doc_id", "text").mapInArrow(
        _set_sizes(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long"
    )
    component = F.coalesce("component", "doc_id").alias("component_id")
    return sizes.join(found, sizes.doc_id == found.node, "left").select("doc_id", "n_shingles", component)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a near copy with a smaller ``doc_id`` in their component.

    Rows without a ``doc_id`` stay; of rows that repeat one, all stay or go together.
    """
    found = near_copy_components(spark, docs, width, percent)
    likely, others = split_by_ids(docs, "doc_id", found)
    return likely.join(found, likely.doc_id == found.node, "left_anti").union(others)

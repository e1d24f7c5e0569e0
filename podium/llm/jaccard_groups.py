"""Exact Jaccard links inside groups of texts that may be near copies.

Callers find candidate groups by some index, loosely. This module settles
them exactly: it gathers each group's texts once, compares their word
shingles and returns links that join precisely the texts connected through
pairs at or above the threshold.

A group of many texts is dealt into blocks by the sizes of their sets, and pairs of
blocks are separate pieces of work, so no task holds more than two blocks however large
a group grows. Sets of very different sizes can't be similar, so only blocks of nearly equal
sizes meet. Small groups share a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.word_hashes import distinct_per_row, shingles, slices, words_of

# Characters of text in one block of a large group, and in one task of small groups.
BLOCK_CHARS = 8_000_000


def similar_roots(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest index among the sets connected to it.

    Two sets link when 100 * intersection >= ``percent`` * union. Sets are
    compared with one pivot at a time. Once every set that was never a pivot
    belongs to one component, no pair is left that could change anything.
    Sets whose values are mostly theirs alone can't reach the threshold with
    any other and are left out.
    """
    n = len(first) - 1
    label, sizes = np.arange(n), np.diff(first)
    vocabulary, ranks, counts = np.unique(values, return_inverse=True, return_counts=True)
    seen = np.concatenate([[0], np.cumsum(counts[ranks] > 1)])
    shared = seen[first[1:]] - seen[first[:-1]]
    live = np.flatnonzero((sizes > 0) & (100 * shared >= percent * sizes))
    if len(live) < 2:
        return label
    size = sizes[live]
    bounds = np.concatenate([[0], np.cumsum(size)])
    ranks = ranks[np.arange(bounds[-1]) + np.repeat(first[live] - bounds[:-1], size)]
    own, mark = label[live], np.zeros(len(vocabulary), bool)
    order = np.argsort((sizes - shared)[live], kind="stable")
    for k, pivot in enumerate(order.tolist()):
        if k and own[pivot] == own[order[0]]:
            continue
        held = ranks[bounds[pivot] : bounds[pivot + 1]]
        mark[held] = True
        common = np.add.reduceat(mark[ranks], bounds[:-1], dtype=np.int64)
        mark[held] = False
        linked = np.unique(own[100 * common >= percent * (size + size[pivot] - common)])
        if len(linked) > 1:
            own[np.isin(own, linked)] = linked[0]
    label[live] = own
    return label


def _link_texts(width: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
        cluster, ids = (table[c].to_numpy() for c in ("cluster", "id"))
        words = words_of(table["text"])
        values, first = distinct_per_row(*shingles(words.hashes, words.first, width))
        cuts = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        root = np.arange(len(ids))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 1:
                root[a:b] = a + similar_roots(values[first[a] : first[b]], first[a : b + 1] - first[a], percent)
        other = ids != ids[root]
        return pa.table({"a": ids[other], "b": ids[root][other]})

    return link


def _with_level(width: int, percent: int):
    """Adds each text's ``level``: similar sets are of the same level or of neighbouring ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"])
            sizes = np.diff(distinct_per_row(*shingles(words.hashes, words.first, width))[1])
            # A little wider than the threshold asks for, so that rounding can't part a pair.
            level = np.log(np.maximum(sizes, 1)) / (np.log(100 / percent) + 1e-9)
            yield batch.append_column("level", pa.array(level.astype(np.int32)))

    return add


def _deal(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The texts of large groups, once for each pair of blocks that they take part in: ``task``, ``low`` and ``high``."""
    leveled = texts.mapInArrow(_with_level(width, percent), "cluster long, id long, text string, level int")
    blocks = leveled.groupBy("cluster", "level").agg(F.ceil((F.sum(F.length("text")) + 1) / BLOCK_CHARS).cast("int").alias("blocks"))
    along = Window.partitionBy("cluster").orderBy("level").rangeBetween
    beside = lambda step: F.coalesce(F.max("blocks").over(along(step, step)), F.lit(0)).alias(f"at_{step + 1}")
    blocks = blocks.select(F.col("cluster").alias("of"), F.col("level").alias("at"), *[beside(step) for step in (-1, 0, 1)])
    dealt = leveled.join(blocks, (F.col("cluster") == F.col("of")) & (F.col("level") == F.col("at")))
    # A block is named by its level and number.
    name = lambda level, number: F.shiftleft(level.cast("long"), 32) + number
    own = name(F.col("level"), F.pmod(F.xxhash64("id"), F.col("at_1")))

    def at(step: int) -> Column:
        """All blocks of the level ``step`` away."""
        count = F.col(f"at_{step + 1}")
        numbers = F.sequence(F.lit(1), F.greatest(F.lit(1), count))
        return F.transform(numbers, lambda n: F.when(n <= count, name(F.col("level") + step, n - 1)))

    met = F.array_compact(F.concat(*[at(step) for step in (-1, 0, 1)]))
    # A block that meets another one is compared within itself there.
    dealt = dealt.select("cluster", "id", "text", own.alias("own"), met.alias("met"))
    dealt = dealt.select("cluster", "id", "text", "own", F.explode("met").alias("other"), F.size("met").alias("n")).where("own != other or n = 1")
    return dealt.select("cluster", "id", "text", F.col("cluster").alias("task"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def linked_texts(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between ids of similar texts of the same cluster.

    ``members`` has ``cluster`` and ``id`` (bigint, not null) and ``text``, and
    is read several times, so pass a saved table. Texts link when their sets of
    ``width``-word shingles have a Jaccard similarity of ``percent`` in a
    hundred or more; the links returned connect the same texts as all such
    pairs would.
    """
    chars = members.groupBy("cluster").agg(F.sum(F.length("text")).alias("chars"))
    total = chars.agg(F.sum("chars")).first()[0] or 0
    tasks = max(1, int(total // BLOCK_CHARS), members.sparkSession.sparkContext.defaultParallelism)
    sized = members.join(chars, "cluster")
    small = sized.where(F.col("chars") <= BLOCK_CHARS).select(
        "cluster", "id", "text", F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("task"), *[F.lit(-1).cast("long").alias(c) for c in ("low", "high")]
    )
    large = sized.where(F.col("chars") > BLOCK_CHARS).select("cluster", "id", "text")
    dealt = small.unionByName(_deal(large, width, percent))
    return dealt.groupBy("task", "low", "high").applyInArrow(_link_texts(width, percent), "a long, b long")

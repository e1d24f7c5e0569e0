"""Exact top-k search by inner product over quantised vectors.

Queries and candidates are dealt into tiles of bounded size. Each pair of a
query tile and a candidate tile is one matrix product, of which every query
keeps its k best; those short lists are then merged in a tree. Nothing is
approximated and no side is broadcast, so both may grow with the data.

Every vector is sent once to each tile of the other side, so tiles are as large as a
task's memory allows and are multiplied slice by slice.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Components in a tile.
TILE_VALUES = 1 << 22
# Rows of a tile multiplied at a time; smaller tiles are only made to keep all cores busy.
QUERY_SLICE = 1024
CANDIDATE_SLICE = 4096
# Lists merged at once for each query.
FAN_IN = 64


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products: as doubles while they stay below 2^53, else as Python integers."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if bound < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in left], object) @ np.array([[int(x) for x in row] for row in right], object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def keep_best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries of each row, in order; equal scores go to smaller ids."""
    # ~x falls as x rises and, unlike -x, never overflows.
    order = np.lexsort((ids, ~scores, rows))
    rows = rows[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], ids[order][kept], scores[order][kept]


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` best scores; equal scores go to smaller ids."""
    allowed = min(k, scores.shape[1])
    floor = np.partition(scores, scores.shape[1] - allowed, axis=1)[:, -allowed]
    rows, columns = np.nonzero(scores >= floor[:, None])
    # ~x falls as x rises and, unlike -x, never overflows.
    order = np.lexsort((ids[columns], ~scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < allowed], columns[place < allowed]


def _search_tile(k: int, levels: int):
    def whole_numbers(vectors: pa.Table) -> np.ndarray:
        values = vectors["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        return np.floor(levels * values).reshape(len(vectors), -1)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            q_ids, c_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            q, c = whole_numbers(queries), whole_numbers(candidates)
            for a in range(0, len(q), QUERY_SLICE):
                best = [np.zeros(0, np.int64)] * 3
                for b in range(0, len(c), CANDIDATE_SLICE):
                    ids = c_ids[b : b + CANDIDATE_SLICE]
                    scores = _products(q[a : a + QUERY_SLICE], c[b : b + CANDIDATE_SLICE])
                    own = q_ids[a : a + QUERY_SLICE, None] == ids[None, :]
                    rows, columns = best_of_tile(np.where(own, np.iinfo(np.int64).min, scores), ids, k)
                    other = ~own[rows, columns]
                    rows, columns = rows[other], columns[other]
                    best = keep_best(*map(np.concatenate, zip(best, (rows, ids[columns], scores[rows, columns]))), k)
                out.append((q_ids[a + best[0]], *best[1:]))
        query, vec, score = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        tile = candidates["candidate_tile"][0].as_py() if len(candidates) else 0
        return pa.table({"query_id": query, "tile": np.full(len(query), tile), "vec_id": vec, "score": score})

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, levels: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest score for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A component x counts as
    floor(levels * x) and the score is the integer inner product. A query is not
    matched with rows of its own ``vec_id``. Equal scores go to the smaller
    ``vec_id``; fewer candidates give fewer rows. Vectors that are null, empty or
    hold null or non-finite components, and rows without a ``vec_id``, take no
    part; vectors of different lengths are not compared. Rows that repeat a
    candidate are ranked each; a repeated query is answered once.
    """
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))

    vectors, queries = (
        df.where(F.col("vec_id").isNotNull() & whole & (F.size("embedding") > 0)) for df in (vectors, queries.dropDuplicates(["vec_id"]))
    )

    def dealt(df: DataFrame, name: str, least: int, tasks: int) -> tuple[DataFrame, int]:
        """``df`` in tiles of TILE_VALUES components, or in up to ``tasks`` smaller ones of ``least`` rows."""
        rows, values = df.agg(F.count("*"), F.sum(F.size("embedding"))).first()
        tiles = max(1, ceil((values or 0) / TILE_VALUES), min(tasks, ceil(rows / least)))
        tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias(name)
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.size("embedding").alias("dims"), tile), tiles

    asked, query_tiles = dealt(queries, "query_tile", QUERY_SLICE, 1)
    held, candidate_tiles = dealt(vectors, "candidate_tile", CANDIDATE_SLICE, 4 * vectors.sparkSession.sparkContext.defaultParallelism)
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    tile = ["dims", "query_tile", "candidate_tile"]
    best = (
        asked.select("*", every(candidate_tiles, "candidate_tile")).groupBy(*tile)
        .cogroup(held.select("*", every(query_tiles, "query_tile")).groupBy(*tile))
        .applyInArrow(_search_tile(k, levels), "query_id long, tile long, vec_id long, score long")
    )
    while candidate_tiles > 1:
        candidate_tiles = ceil(candidate_tiles / FAN_IN)
        best = best.withColumn("tile", F.floor(F.col("tile") / FAN_IN))
        order = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

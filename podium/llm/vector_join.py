"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of
each other. Vectors are projected on the few directions in which the corpus
varies most, laid out in the order of the grid cells (of side epsilon) that
they fall into, and cut into blocks of bounded size. The sequence of blocks is
joined with itself interval by interval: two intervals whose boxes are more than
epsilon apart can't hold a link and are dropped with all that lies in them, the others are
split and their parts compared, down to pairs of blocks. Each such pair is one
matrix product.

Equal vectors are compared once, however many copies there are. Vectors of
different lengths have no cosine, so each length has a sequence of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from collections.abc import Iterator
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.work_tables import WorkTables

BLOCK_ROWS = 1024
# Directions whose grid cells order the vectors and bound the blocks.
LEADING = 3
# Components that the directions are sought in; later ones only count in the comparison.
MEASURED = 512
# An interval is split into 2^SPLIT_BITS parts.
SPLIT_BITS = 4


def usable(vector: str) -> F.Column:
    """True for vectors without null or non-finite components and with a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_length(vectors: pa.Array, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of its vectors and the first ``most`` components of their unit rows."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, unit_rows(vectors.take(pa.array(at)))[:, :most]


def _moments(size: int):
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, rows in _by_length(batch["vector"], size):
                total[: rows.shape[1], : rows.shape[1]] += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(size * size, dtype=np.int64), "total": total.ravel()})

    return moments


def leading_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """LEADING orthonormal directions of the largest second moments over all vectors; zeros if there are fewer."""
    sums = vectors.select("vector").mapInArrow(_moments(size), "cell long, total double")
    moments = np.zeros(size * size)
    for cell, total in sums.groupBy("cell").agg(F.sum("total")).collect():
        moments[cell] = total
    found = np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1][:, :LEADING]
    return np.pad(found, ((0, 0), (0, LEADING - found.shape[1])))


def _project(directions: np.ndarray):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = np.zeros((batch.num_rows, LEADING))
            for at, rows in _by_length(batch["vector"], len(directions)):
                along[at] = rows @ directions[: rows.shape[1]]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(along.ravel()), LEADING).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "along"])

    return project


def _number_blocks(most: int):
    """Numbers runs of up to ``most`` rows of the same label and length, in the order they come."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, last = (TaskContext.get().partitionId() << 33) - 1, most, None
        for batch in batches:
            numbers = []
            for kind in zip(batch["label"].to_pylist(), batch["dims"].to_pylist()):
                if held == most or kind != last:
                    block, held, last = block + 1, 0, kind
                held += 1
                numbers.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *batch.columns], ["block", *batch.schema.names])

    return number


def _neighbour_blocks(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks of one sequence whose boxes come within epsilon of each other.

    ``boxes`` has ``label``, ``dims``, ``block`` and the box's edges, and is read
    once per level of intervals, so pass a saved table.
    """
    # Blocks are numbered without gaps from one partition to the next; there are as many counts as partitions.
    part = F.shiftright("block", 33)
    counts = sorted(boxes.groupBy(part.alias("part")).agg(F.max("block").alias("last")).collect())
    before, starts = 0, []
    for number, last in counts:
        starts.append((number, before - (number << 33)))
        before += last - (number << 33) + 1
    starts = F.broadcast(boxes.sparkSession.createDataFrame(starts, "part long, shift long"))
    numbered = boxes.join(starts, part == F.col("part")).withColumn("place", F.col("block") + F.col("shift"))
    levels = -(-max(before - 1, 1).bit_length() // SPLIT_BITS)
    edges = [f(f"{n}{k}").alias(f"{n}{k}") for k in range(LEADING) for n, f in (("low", F.min), ("high", F.max))]

    def intervals(level: int, side: str) -> DataFrame:
        """The intervals of a level, each with the number of the one that it is part of."""
        number = F.shiftright("place", SPLIT_BITS * level)
        found = numbered.groupBy("label", "dims", number.alias("number")).agg(*edges, F.min("block").alias("block"))
        whole = F.shiftright("number", SPLIT_BITS).alias(side)
        return found.select("label", "dims", whole, *[F.col(c).alias(f"{side}_{c}") for c in found.columns[2:]])

    gap = [
        F.greatest(F.lit(0.0), F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}"))
        for k in range(LEADING)
    ]
    near = sum((g * g for g in gap), F.lit(0.0)) <= epsilon * epsilon + 1e-9
    pairs = numbered.select("label", "dims", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    for level in reversed(range(levels)):
        parts = pairs.join(intervals(level, "a"), ["label", "dims", "a"]).join(intervals(level, "b"), ["label", "dims", "b"])
        parts = parts.where((F.col("a_number") <= F.col("b_number")) & near)
        pairs = parts.select("label", "dims", F.col("a_number").alias("a"), F.col("b_number").alias("b"), F.col("a_block").alias("left"), F.col("b_block").alias("right"))
    return pairs.select(F.col("left").alias("a"), F.col("right").alias("b"))


def _compare(cosine: float):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        (a_ids, a_copies), (b_ids, b_copies) = ([t[c].to_numpy() for c in ("id", "copies")] for t in (left, right))
        linked = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= cosine
        alone = left["a"][0].as_py() == left["b"][0].as_py()
        if alone:
            linked &= a_ids[:, None] != b_ids[None, :]
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(rows, columns)]
        ids = np.concatenate([a_ids[rows], b_ids[columns]])
        counts = np.concatenate([linked @ b_copies[columns], (0 if alone else 1) * (a_copies[rows] @ linked)])
        root_a, root_b, most = a_ids[rows], b_ids[columns], np.iinfo(np.int64).max
        while len(rows):
            new_a = np.minimum(root_a, np.where(linked, root_b, most).min(1))
            new_b = np.minimum(root_b, np.where(linked, new_a[:, None], most).min(0))
            if (new_a == root_a).all() and (new_b == root_b).all():
                break
            root_a, root_b = new_a, new_b
        return pa.table(
            {"id": pa.array(ids, pa.int64()), "links": pa.array(counts, pa.int64()), "root": pa.array(np.concatenate([root_a, root_b]), pa.int64())}
        )

    return compare


def join_near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors of one
    label link when their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other rows a vector links with, ``component_id`` is
    the smallest ``vec_id`` reachable by links, and ``kept`` marks the vector
    that bears it. Vectors that are null, zero or hold null or non-finite
    components link with nothing, and neither do those without a label or id.
    Vectors of different lengths don't link.
    """
    tables = WorkTables(spark, "vector_join")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), "label")
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
    longest = whole.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    copies = whole.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = tables.save(copies.withColumn("dims", F.size("vector")))
    directions, epsilon = leading_directions(distinct, min(longest, MEASURED)), float(np.sqrt(2 - 2 * cosine))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    order = ["label", "dims", *[F.floor(F.col("along")[k] / epsilon) for k in range(LEADING)], "id"]
    along = distinct.mapInArrow(_project(directions), f"{schema}, along array<double>")
    ordered = along.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = tables.save(ordered.mapInArrow(_number_blocks(BLOCK_ROWS), f"block long, {schema}, along array<double>"))
    edges = [f(F.col("along")[k]).alias(f"{n}{k}") for k in range(LEADING) for n, f in (("low", F.min), ("high", F.max))]
    boxes = tables.save(placed.groupBy("label", "dims", "block").agg(*edges))
    pairs = tables.save(_neighbour_blocks(boxes, epsilon))
    held = placed.select("block", "id", "copies", "vector")
    # Both sides come from the same tables; naming the columns anew keeps Spark from mixing them up.
    left, right = (
        held.join(pairs.withColumn("block", F.col(side)), "block")
        .select(*[F.col(c).alias(c) for c in ("a", "b", "id", "copies", "vector")])
        .groupBy("a", "b")
        for side in ("a", "b")
    )
    found = tables.save(left.cogroup(right).applyInArrow(_compare(cosine), "id long, links long, root long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(spark, found.select("id", "root"))
    summary = (
        distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("label", "vector", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    own = F.coalesce("component", "vec_id")
    return rows.join(summary, ["label", "vector"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), own).alias("component_id"),
        F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"),
    )

"""Arg-max per group and top-k reports.

``best_per_group`` keeps, for every group, the one row that sorts first by
an ordering with deterministic tie-breaks. It is written as ``min`` over a
struct whose fields are the ordering keys followed by the payload, which
Spark plans as a partial aggregate before the shuffle and a final one after
it: each map task sends one candidate row per group, never the group
itself, so a hot group cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

_ASC = "asc"
_DESC = "desc"


def _sortable(df: DataFrame, column: str, direction: str) -> Column:
    """A column that sorts ascending in the wanted direction."""
    c = F.col(column)
    if direction == _ASC:
        return c
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        return -c
    if isinstance(data_type, DateType):
        return -F.unix_date(c)
    if isinstance(data_type, TimestampType):
        return -F.unix_micros(c)
    raise TypeError(f"cannot order {column} ({data_type}) descending inside a struct")


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    payload: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per group: the row that comes first under ``order``.

    ``order`` lists ``(column, "asc" | "desc")`` pairs; later pairs break
    ties of earlier ones, so the winner does not depend on arrival order.
    Descending text keys are not supported. Rows whose first ordering
    column is null are ignored. The result has the keys, the ordering
    columns and the payload columns, plus any other aggregates given in
    ``also`` (computed in the same pass, over the same rows).
    """
    order_cols = [c for c, _ in order]
    extra = [c for c in payload if c not in order_cols]
    fields = [_sortable(df, c, d).alias(f"_o{i}") for i, (c, d) in enumerate(order)]
    fields += [F.col(c).alias(c) for c in order_cols + extra]
    best = (
        df.where(F.col(order_cols[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.min(F.struct(*fields)).alias("_best"), *also)
    )
    also_names = [c for c in best.columns if c not in (*keys, "_best")]
    return best.select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + extra], *also_names
    )


def top_n(
    df: DataFrame,
    n: int,
    order: Sequence[Column],
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based, distinct rank.

    ``limit`` after ``orderBy`` runs as a take-ordered: each task keeps its
    own best ``n`` and only those are merged, so the ranking window below
    sees at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, keys: Sequence[str], by: str, tie_break: str) -> DataFrame:
    """Arg-max: the row with the largest ``by`` per group, the smallest ``tie_break`` on a tie.

    The result has the keys, ``by`` and ``tie_break``.
    """
    return best_per_group(df, keys, [(by, "desc"), (tie_break, "asc")])


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by key (byte order of the text), keeping duplicates; used when writing.

    Rows with equal keys are further ordered by their position in the input,
    which gives the range partitioner distinct sort values to split on: a key
    held by a third of all rows is spread over many tasks instead of one.
    """
    return df.orderBy(F.col(key).asc(), F.monotonically_increasing_id())

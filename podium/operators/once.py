"""Evaluating an expensive per-row expression exactly once.

Catalyst pushes a filter below the projection that defines the columns it
tests, copying each column's defining expression into the predicate. For a
cheap expression that is what we want. For an expensive one, such as
cutting a 2 KB roster line into fields with a regular expression, every
predicate that mentions the column evaluates it again: a filter on a
line's width, its height field and its height range cuts the line three
more times.

``compute_once`` adds the columns through a one-element ``inline``
generator instead. A generator's output is a real column to the operators
above it, so filters refer to it without being able to copy its
definition, and the expression runs once per row inside generated code.
Rows are never dropped or repeated: the generated array always has
exactly one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the given columns added, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))

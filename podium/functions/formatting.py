"""Report text: numbers, percentage labels and record strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def float_text(c: Column | str) -> Column:
    """Print a number as the shortest decimal that reads back to the same 32-bit float.

    Always with a point (``150.0``, ``173.57143``); very large or small
    magnitudes use the ``1.0E7`` form.
    """
    return _col(c).cast("float").cast("string")


def format_share(part: Column | str, total: Column | str, label: str) -> Column:
    """``<label>: 33.33%`` from integer counts, or ``No athletes`` when ``total`` is 0.

    The percentage is rounded half up from the exact fraction
    ``100 * part / total``: the hundredths are ``(20000 * part + total) div
    (2 * total)``, computed in integers so no binary rounding creeps in.
    """
    part, total = _col(part).cast("long"), _col(total).cast("long")
    hundredths = F.call_function("div", part * 20000 + total, total * 2)
    text = F.concat(
        F.lit(f"{label}: "),
        F.call_function("div", hundredths, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(total > 0, text).otherwise(F.lit("No athletes"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` as a double, null when ``total`` is 0."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(total).cast("double"))



def format_record(template: str, *cols: Column | str) -> Column:
    """Report text from a ``%s`` template and columns already printed as text.

    ``format_record("{max height = %s, athlete = %s}", float_text("h"), "name")``
    gives ``{max height = 200.0, athlete = BRAGA Bruno}``.
    """
    return F.format_string(template, *[_col(c) for c in cols])

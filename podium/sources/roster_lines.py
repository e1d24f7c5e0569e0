"""Turning raw roster text lines into fields.

Roster files are comma-delimited text, one athlete per line, sometimes with
header lines, blank lines and CRLF line ends. Two ways of cutting a line
are offered:

* the *plain split* cuts at every comma and ignores quotes, as the
  published roster reports always have, so a quoted ``"SURNAME, Given"``
  shifts every later field by one; trailing empty fields are dropped;
* the *CSV split* honours double quotes: a field that starts with ``"``
  runs to its closing quote and may hold commas, and ``""`` inside it
  stands for one quote.

Both are Spark column expressions, so a roster table of any size is cut in
parallel, inside generated code, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import drop_trailing_cr, is_blank_line, strip_bom
from podium.operators.once import compute_once

# Field positions (from 0) of the roster line layout.
ROSTER_LAYOUT = (
    "code", "name", "name_short", "name_tv", "gender", "function", "country_code",
    "country", "country_full", "nationality", "nationality_full", "nationality_code",
    "height", "weight", "disciplines", "events", "birth_date",
)
POSITION = {name: i for i, name in enumerate(ROSTER_LAYOUT)}

HEADER_FIELD = "code"

# One CSV field: a quoted run (possessive, so long fields cannot backtrack),
# possibly followed by stray text up to the next comma; or an unquoted field.
# A quote that never closes runs to the end of the line.
_QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
_UNCLOSED = r'"(?:[^"]++|"")*+\z'
_FIELD = rf'(?:{_QUOTED}|[^,"][^,]*+|)'
CSV_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
CSV_FIELD_PATTERN = rf",({_QUOTED}|{_UNCLOSED}|[^,]*+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(line: Column | str = "line") -> Column:
    """The line as received with one trailing carriage return removed."""
    return drop_trailing_cr(_col(line))


def split_fields(text: Column | str) -> Column:
    """Cut at every comma, quotes not honoured, trailing empty fields dropped.

    A blank or comma-only line gives one empty field.
    """
    return F.split(F.rtrim(_col(text), F.lit(",")), ",")


def is_header_field(first: Column | str) -> Column:
    """True when a line's first field, without a leading U+FEFF, is ``code``."""
    return strip_bom(_col(first)) == HEADER_FIELD


def is_split_header(text: Column | str) -> Column:
    """True when the text before the first comma, without a leading U+FEFF, is ``code``."""
    return is_header_field(F.substring_index(_col(text), ",", 1))


def field(fields: Column | str, position: int | Column) -> Column:
    """Field at a 0-based position, null when the line is too short."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return F.get(_col(fields), pos)


def last_field(fields: Column | str) -> Column:
    """The last field of a line with at least two fields, else null."""
    f = _col(fields)
    return F.when(F.size(f) >= 2, F.get(f, F.size(f) - 1))


def has_closed_quotes(text: Column | str) -> Column:
    """True when every field that opens with a quote also closes it."""
    return _col(text).rlike(CSV_LINE_PATTERN)


def _unquote(f: Column) -> Column:
    body = F.regexp_extract(f, r'\A"((?:[^"]++|"")*+)"?', 1)
    tail = F.regexp_extract(f, r'(?s)\A"(?:[^"]++|"")*+"(.*)', 1)
    return F.when(
        f.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)
    ).otherwise(f)


def raw_csv_fields(text: Column | str) -> Column:
    """CSV fields of a line as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(CSV_FIELD_PATTERN), 1)


def csv_fields(text: Column | str) -> Column:
    """CSV fields of a line with enclosing quotes removed.

    A quote that never closes takes the rest of the line as its field, as
    lenient CSV readers do; ``has_closed_quotes`` tells such lines apart.
    """
    return F.transform(raw_csv_fields(text), _unquote)


def ends_unclosed(raw_fields: Column | str) -> Column:
    """True when the last raw CSV field opens a quote that never closes.

    A quote that never closes takes the rest of the line, so it can only
    be the last field: this is ``not has_closed_quotes`` without scanning
    the line a second time.
    """
    f = _col(raw_fields)
    return F.get(f, F.size(f) - 1).rlike(rf"\A{_UNCLOSED}")


def first_csv_field(text: Column | str) -> Column:
    """The first CSV field alone, without cutting the rest of the line."""
    raw = F.regexp_extract(_col(text), rf"\A({_QUOTED}|{_UNCLOSED}|[^,]*+)", 1)
    return _unquote(raw)


def csv_field_at(text: Column | str, position: int) -> Column:
    """CSV field ``position`` (from 0) alone, null when the line has fewer fields.

    Only the line's prefix up to that field is matched, so reports that
    need one early field do not pay for cutting the whole line.
    """
    any_field = rf"(?:{_QUOTED}|{_UNCLOSED}|[^,\"][^,]*+|)"
    pattern = rf"\A(?:{any_field},){{{position}}}({any_field})"
    found = F.regexp_extract_all(_col(text), F.lit(pattern), 1)
    return _unquote(F.get(found, F.lit(0)))


def is_csv_header(text: Column | str) -> Column:
    """True when the first CSV field, without a leading U+FEFF, is ``code``."""
    return is_header_field(first_csv_field(text))


def split_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Non-header lines as ``text`` and plain-split ``fields``, plus the ``keep`` columns.

    Each line is cut once; the header test reads the first cut field, which
    is the text before the first comma.
    """
    rows = compute_once(lines.select(*keep, line_text("line").alias("text")), fields=split_fields("text"))
    return rows.where(~is_header_field(F.get(F.col("fields"), F.lit(0))))


def csv_value(fields: Column | str, position: int) -> Column:
    """Field ``position`` (from 0) of raw CSV fields with its enclosing quotes removed.

    Fields are unquoted one at a time, when read, rather than all at once
    through a higher-order function, which Spark would evaluate outside
    generated code.
    """
    return _unquote(F.get(_col(fields), F.lit(position)))


def cut_csv(lines: DataFrame, *keep: str) -> DataFrame:
    """All lines cut as CSV: ``text``, raw ``fields`` (read them with ``csv_value``), and
    ``closed``, ``blank`` and ``header`` flags.
    """
    rows = compute_once(lines.select(*keep, line_text("line").alias("text")), fields=raw_csv_fields("text"))
    return compute_once(
        rows, closed=~ends_unclosed("fields"), blank=is_blank_line("text"), header=is_header_field(csv_value("fields", 0))
    )


def csv_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines cut as CSV: ``text``, raw ``fields`` (read them with ``csv_value``), and
    ``closed`` and ``blank`` flags.

    Header lines are left out; blank lines and lines with an unclosed quote
    are kept so that callers can decide what to do with them.
    """
    return cut_csv(lines, *keep).where(~F.col("header")).drop("header")


def csv_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Non-header lines as ``text`` with a ``blank`` flag, without cutting them into fields.

    The header test reads only the first CSV field, so reports that need
    whole lines do not pay for cutting every field.
    """
    rows = compute_once(
        lines.select(*keep, line_text("line").alias("text")),
        first=first_csv_field("text"),
        blank=is_blank_line("text"),
    )
    return rows.where(~is_header_field("first")).drop("first")

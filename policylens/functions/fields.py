"""Column expressions over raw export lines.

A line is split at every comma, with quotes meaning nothing, the way the
stage jobs read it. Every expression here is a Spark built-in, so it runs
inside whole-stage code generation. ``split_part`` splits the line once per
projection: Spark shares the split between the fields it feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policylens.schema import POLICY_COLUMNS

COMMA = ","


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a plain comma split; '' past the end."""
    return F.split_part(_c(line), F.lit(COMMA), F.lit(index + 1))


def first_field(line: Column | str) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(_c(line), COMMA, 1)


def starts_with_field(line: Column | str, value: str) -> Column:
    """True when field 0 is exactly ``value``.

    Written as a prefix test plus an equality so that a Parquet scan of the
    lines can receive it as a pushed filter; it is exactly ``first_field ==
    value`` when ``value`` holds no comma.
    """
    line = _c(line)
    return line.startswith(value + COMMA) | (line == value)


def comma_count(text: Column | str) -> Column:
    text = _c(text)
    return F.length(text) - F.length(F.replace(text, F.lit(COMMA), F.lit("")))


def raw_field_count(line: Column | str) -> Column:
    """Number of comma-separated pieces, empty ones included."""
    return (comma_count(line) + 1).cast("int")


def n_fields(line: Column | str) -> Column:
    """1-based position of the last non-empty field; 0 when there is none.

    Trailing empty fields do not count, so ',,,' gives 0.
    """
    trimmed = F.rtrim(_c(line), F.lit(COMMA))
    return F.when(trimmed == "", F.lit(0)).otherwise(comma_count(trimmed) + 1).cast("int")


def policy_fields(line: Column | str) -> list[Column]:
    """The 26 named policy columns of a line, by position, never null."""
    return [field(line, i).alias(name) for i, name in enumerate(POLICY_COLUMNS)]


def valid_date(text: Column | str) -> Column:
    """DATE of an 8-digit ``yyyyMMdd`` text forming a real calendar date, else null."""
    text = _c(text)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def numeric_level(text: Column | str) -> Column:
    """Numeric value of a level written as digits with optional decimals, else null."""
    text = _c(text)
    return F.when(text.rlike("^[0-9]+([.][0-9]+)?$"), text.try_cast("double"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def file_name(path: Column | str) -> Column:
    """Part of a path after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def is_visible_file(path: Column | str) -> Column:
    """False for files a Hadoop-style reader skips: names starting '_' or '.'."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def null_as_empty(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(""))

"""Named policy columns, filters and the cohort projection.

Operators take and return DataFrames with named columns, so they work the
same on raw export lines (after ``parse_policy``) and on records already read
as CSV (after ``fill_empty``). Levels are compared as exact text: '3.0' is
not '3.00'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policylens.functions.fields import n_fields, null_as_empty, policy_fields, starts_with_field
from policylens.schema import (
    COHORT_COLUMNS,
    COHORT_LEVELS,
    DEFAULT_COUNTRY,
    MIN_FIELDS,
    POLICY_COLUMNS,
)


def parse_policy(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds the 26 policy columns and ``n_fields`` to a DataFrame of lines.

    Fields come from a plain comma split; a missing field is ''. Columns in
    ``keep`` are carried along. Spark prunes the fields a query never uses.
    """
    line = F.col(line_col)
    extra = [F.col(c) for c in keep if c != line_col]
    return lines.select(
        *extra,
        line.alias("line"),
        n_fields(line).alias("n_fields"),
        *policy_fields(line),
    )


def fill_empty(records: DataFrame, columns: tuple[str, ...] = POLICY_COLUMNS) -> DataFrame:
    """Null policy fields read as '' (for records read as CSV)."""
    return records.select(
        *[null_as_empty(c).alias(c) if c in columns else F.col(c) for c in records.columns]
    )


def filter_country_lines(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, line_col: str = "line", others_as_null: bool = False
) -> DataFrame:
    """Raw lines whose first field is exactly ``country`` (no trimming or unquoting).

    With ``others_as_null`` the other rows stay, without their line: a job that must also
    know which files arrived then needs no second read.
    """
    is_country = starts_with_field(line_col, country)
    if others_as_null:
        return lines.withColumn(line_col, F.when(is_country, F.col(line_col)))
    return lines.where(is_country)


def filter_country(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return df.where(F.col("country") == country)


def is_well_formed() -> Column:
    """The cohort jobs' guard: at least 9 fields and a non-empty country."""
    return (F.col("n_fields") >= MIN_FIELDS) & (F.col("country") != "")


def filter_well_formed(df: DataFrame) -> DataFrame:
    return df.where(is_well_formed())


def at_level(level: str) -> Column:
    """School and workplace closing both exactly ``level``."""
    return (F.col("school_closing") == level) & (F.col("workplace_closing") == level)


def filter_level(df: DataFrame, level: str) -> DataFrame:
    return df.where(at_level(level))


def filter_cohort(df: DataFrame, cohort: str) -> DataFrame:
    """Rows of the 'lockdown' or the 'control' cohort."""
    return filter_level(df, COHORT_LEVELS[cohort])


def cohort_name() -> Column:
    """'lockdown', 'control' or null for each row."""
    expr = F.lit(None).cast("string")
    for name, level in COHORT_LEVELS.items():
        expr = F.when(at_level(level), F.lit(name)).otherwise(expr)
    return expr


def is_cohort(name: str) -> Column:
    return at_level(COHORT_LEVELS[name])


def project_cohort(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stored cohort columns: state, date_stamp and seven level/notes pairs."""
    return df.select(*[F.col(c) for c in keep], *[null_as_empty(c).alias(c) for c in COHORT_COLUMNS])


def us_policy(lines: DataFrame, country: str = DEFAULT_COUNTRY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines of one country."""
    return parse_policy(filter_country_lines(lines, country), keep=keep)

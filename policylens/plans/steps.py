"""Each step of the staged jobs as a query over the export lines.

These expose the single operators the stage jobs are built from (filters,
projections, counts, sorts and sinks) so each can be checked and reused on
its own. Sink steps write to a folder (a new one under the checkpoint
directory unless given) and return the stored lines as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import work_folder
from policylens.operators.policy import filter_cohort, filter_well_formed, project_cohort
from policylens.operators.ranking import count_by_state, sort_by_entries, top_states
from policylens.plans.common import LINES_CTE, country_lines, lines_of, parsed_lines
from policylens.schema import COHORT_MEASURE_COLUMNS, DEFAULT_COUNTRY, POLICY_COLUMNS
from policylens.sinks.text import write_cohort, write_counts, write_lines, write_ranking
from policylens.sources.files import read_lines, read_numbered_lines

_COHORT_FIELDS = (5, 7, 8, 10, 11, 13, 14, 16, 17, 19, 20, 22, 23, 25)


def _policy_sql(where: str, source: str = "l") -> str:
    fields = ", ".join(f"split_part(line, ',', {i + 1}) AS {c}" for i, c in enumerate(POLICY_COLUMNS))
    return LINES_CTE + f"SELECT line, CAST(nf AS INTEGER) AS n_fields, {fields} FROM {source} WHERE {where}"


def filter_country_rows(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Parsed lines whose first field is exactly the country."""
    return country_lines(spark, data_dir, country=country)


FILTER_COUNTRY_SQL = _policy_sql("f0 = 'United States'")


def filter_well_formed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines passing the cohort guard (9 fields or more, non-empty country)."""
    return filter_well_formed(parsed_lines(spark, data_dir))


FILTER_WELL_FORMED_SQL = _policy_sql("nf >= 9 AND f0 <> ''")


def _cohort_rows(spark: SparkSession, data_dir: str, cohort: str, country: str) -> DataFrame:
    return filter_cohort(filter_well_formed(country_lines(spark, data_dir, country=country)), cohort)


def filter_lockdown_rows(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Well-formed country lines with school and workplace closing both '3.00'."""
    return _cohort_rows(spark, data_dir, "lockdown", country)


FILTER_LOCKDOWN_SQL = _policy_sql("f0 = 'United States' AND nf >= 9 AND f5 = '3.00' AND f8 = '3.00'")


def filter_control_rows(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Well-formed country lines with school and workplace closing both '0.00'."""
    return _cohort_rows(spark, data_dir, "control", country)


FILTER_CONTROL_SQL = _policy_sql("f0 = 'United States' AND nf >= 9 AND f5 = '0.00' AND f8 = '0.00'")

_CONTROL_WHERE = "f0 = 'United States' AND nf >= 9 AND f5 = '0.00' AND f8 = '0.00'"


def project_state_date(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The key of each control-cohort row: state and date_stamp."""
    return project_cohort(_cohort_rows(spark, data_dir, "control", country)).select("state", "date_stamp")


PROJECT_STATE_DATE_SQL = LINES_CTE + f"SELECT f2 AS state, f4 AS date_stamp FROM l WHERE {_CONTROL_WHERE}"


def project_measures(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The fourteen level and notes values of each control-cohort row, in stored order."""
    return project_cohort(_cohort_rows(spark, data_dir, "control", country)).select(*COHORT_MEASURE_COLUMNS)


PROJECT_MEASURES_SQL = LINES_CTE + "SELECT {} FROM l WHERE {}".format(
    ", ".join(f"split_part(line, ',', {i + 1}) AS {c}" for i, c in zip(_COHORT_FIELDS, COHORT_MEASURE_COLUMNS)),
    _CONTROL_WHERE,
)


def control_counts(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Control-cohort rows per state, every state (state, entries)."""
    return count_by_state(_cohort_rows(spark, data_dir, "control", country))


CONTROL_COUNTS_SQL = LINES_CTE + f"SELECT f2 AS state, count(*) AS entries FROM l WHERE {_CONTROL_WHERE} GROUP BY 1"


def sorted_control_counts(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Control counts ordered by entries descending, then state ascending."""
    return sort_by_entries(control_counts(spark, data_dir, country))


def top_control_states(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, k: int = 10) -> DataFrame:
    """The first ``k`` control states by entries, ties by state; no rows added for ties at the cut."""
    return top_states(control_counts(spark, data_dir, country), k)


TOP_CONTROL_STATES_SQL = CONTROL_COUNTS_SQL + " ORDER BY entries DESC, state LIMIT 10"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path, keep_bom=False)


def sink_country_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the country's lines unchanged; returns the stored lines."""
    path = output or work_folder(spark, "country-lines")
    write_lines(lines_of(spark, data_dir).where(F.col("line").startswith(DEFAULT_COUNTRY + ",")
                                                | (F.col("line") == DEFAULT_COUNTRY)), path)
    return _stored(spark, path)


SINK_LINES_SQL = LINES_CTE + "SELECT line FROM l WHERE f0 = 'United States'"


def sink_control_cohort(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the control cohort as cohort text; returns the stored lines."""
    path = output or work_folder(spark, "control-cohort")
    write_cohort(project_cohort(_cohort_rows(spark, data_dir, "control", DEFAULT_COUNTRY)), path)
    return _stored(spark, path)


SINK_COHORT_SQL = LINES_CTE + "SELECT {} AS line FROM l WHERE {}".format(
    "f2 || ':' || f4 || ',' || chr(9) || "
    + " || ',' || ".join(f"split_part(line, ',', {i + 1})" for i in _COHORT_FIELDS),
    _CONTROL_WHERE,
)


def sink_state_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the control counts file; returns its lines with their place in the file."""
    path = output or work_folder(spark, "counts")
    write_counts(control_counts(spark, data_dir), path)
    return read_numbered_lines(spark, path)


SINK_STATE_COUNTS_SQL = LINES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY f2 || ':') AS INTEGER) AS position,
       f2 || ':' || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM l WHERE {_CONTROL_WHERE} GROUP BY f2
"""


def sink_ranking(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the top-ten ranking file; returns its lines with their place in the file."""
    path = output or work_folder(spark, "ranking")
    write_ranking(top_control_states(spark, data_dir), path)
    return read_numbered_lines(spark, path)


SINK_RANKING_SQL = LINES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, f2) AS INTEGER) AS position,
       f2 || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM l WHERE {_CONTROL_WHERE} GROUP BY f2 ORDER BY position LIMIT 10
"""


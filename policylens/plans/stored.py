"""Queries over the stored output of earlier runs (cohort and counts text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import work_folder
from policylens.operators.ranking import count_by_state, top_k_per_group, top_states
from policylens.sources.stored import cohort_states, split_count_runs
from policylens.sources.tables import cohort_lines, count_lines
from policylens.storage import stored

# A ranking file has a few lines, so a task's time goes into creating files, not into writing them.
FILES_PER_TASK = 50


def read_cohort_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of every stored cohort line (text before ',' and then before ':')."""
    return cohort_states(cohort_lines(spark, data_dir))


READ_COHORT_STATES_SQL = """
SELECT split_part(split_part(line, ',', 1), ':', 1) AS state FROM cohort_lines
WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$')
"""


def stored_cohort_top_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the most stored cohort lines (state, entries)."""
    return top_states(count_by_state(cohort_states(cohort_lines(spark, data_dir))), k)


STORED_COHORT_TOP_STATES_SQL = """
SELECT split_part(split_part(line, ',', 1), ':', 1) AS state, count(*) AS entries FROM cohort_lines
WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$')
GROUP BY 1 ORDER BY entries DESC, state LIMIT 10
"""


def read_state_counts(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of every stored counts file whose run has only whole-number counts.

    Rejected runs, each with its first bad line and the reason, are stored
    at ``quarantine`` (a new folder by default) as Parquet.
    """
    good, bad = split_count_runs(count_lines(spark, data_dir))
    bad.write.mode("errorifexists").parquet(quarantine or work_folder(spark, "count-quarantine"))
    return good.select("run_folder", "state", "entries")


def count_run_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of stored counts rejected for a count that is not a whole 64-bit number.

    One row per rejected run: run_folder, its first bad line (by line id) and
    the reason, so the run can be recounted from its cohort.
    """
    _, quarantine = split_count_runs(count_lines(spark, data_dir))
    return quarantine.select("run_folder", "first_bad_line", "reason")


# DuckDB: count lines with their parsed count, and the runs that hold a bad one.
_COUNTS_SQL = r"""
WITH c AS (
  SELECT run_folder, line, split_part(line, ':', 1) AS state,
         regexp_replace(split_part(line, ':', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM count_lines
), p AS (
  SELECT *, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS entries FROM c
), good AS (
  SELECT * FROM p WHERE run_folder NOT IN (SELECT run_folder FROM p WHERE entries IS NULL)
)
"""

READ_STATE_COUNTS_SQL = _COUNTS_SQL + "SELECT run_folder, state, entries FROM good"


def rank_stored_counts(spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` lines of each good run by count, then state; repeated states stay separate.

    Under ``output`` (a new folder by default) each good run gets one ranking
    file (``rankings/run_folder=<run>/``, lines ``state<TAB>entries`` in rank
    order) and each failed run is reported with its first bad line
    (``failed_runs``).
    """
    order = [F.col("entries").desc(), F.col("state").asc()]
    top, bad = split_count_runs(
        count_lines(spark, data_dir), per_run=lambda lines: top_k_per_group(lines, ("run_folder",), order, k)
    )
    top = stored(top.select("run_folder", "position", "state", "entries"), "run-ranking")
    base = output or work_folder(spark, "run-rankings")
    runs = top.where("position = 1").count()
    (
        top.repartition(runs // FILES_PER_TASK + 1, "run_folder")
        .sortWithinPartitions("run_folder", "position")
        .select("run_folder", F.concat("state", F.lit("\t"), F.col("entries").cast("string")).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("run_folder")
        .text(f"{base}/rankings")
    )
    bad.write.mode("errorifexists").parquet(f"{base}/failed_runs")
    return top


RANK_STORED_COUNTS_SQL = _COUNTS_SQL + """
SELECT run_folder, CAST(position AS INTEGER) AS position, state, entries FROM (
  SELECT run_folder, state, entries,
         row_number() OVER (PARTITION BY run_folder ORDER BY entries DESC, state) AS position
  FROM good
) WHERE position <= 10
"""

COUNT_RUN_QUARANTINE_SQL = _COUNTS_SQL + """
SELECT run_folder, arg_min(line, line_id) AS first_bad_line,
       'count is not a whole 64-bit number' AS reason
FROM (SELECT p.*, c.line_id FROM p JOIN count_lines c USING (run_folder, line))
WHERE entries IS NULL GROUP BY run_folder
"""

"""Cohorts over calendar time: months, weeks, date ranges, coverage, episodes.

A lockdown day of a state is a real calendar date on which it has a line of
the country with school and workplace closing both '3.00'. Window steps run
only after reducing lines to distinct (state, day) pairs, so a heavy state
costs its number of days, not its number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.functions.fields import numeric_level
from policylens.operators.policy import filter_cohort, is_cohort
from policylens.operators.runs import consecutive_runs, distinct_days, longest_run
from policylens.plans.common import LINES_CTE, country_lines, dated
from policylens.schema import DEFAULT_COUNTRY


def _dated_us(spark: SparkSession, data_dir: str, *extra: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return dated(country_lines(spark, data_dir, *extra, country=country))


def lockdown_lines(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Dated lockdown-cohort lines of the country, with ``day``."""
    return filter_cohort(_dated_us(spark, data_dir, country=country), "lockdown")


def monthly_lockdown_counts(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Lockdown rows and distinct days per state and month (yyyyMM)."""
    rows = lockdown_lines(spark, data_dir, country)
    return rows.groupBy("state", F.substring("date_stamp", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date_stamp").alias("distinct_days")
    )


MONTHLY_LOCKDOWN_COUNTS_SQL = LINES_CTE + """
SELECT f2 AS state, substr(f4, 1, 6) AS month, count(*) AS rows, count(DISTINCT f4) AS distinct_days
FROM us WHERE f5 = '3.00' AND f8 = '3.00' AND d IS NOT NULL GROUP BY 1, 2
"""


def lockdown_date_range(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """First and last lockdown date and lockdown rows per state."""
    rows = lockdown_lines(spark, data_dir, country)
    return rows.groupBy("state").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count(F.lit(1)).alias("lockdown_rows"),
    )


LOCKDOWN_DATE_RANGE_SQL = LINES_CTE + """
SELECT f2 AS state, min(d) AS first_date, max(d) AS last_date, count(*) AS lockdown_rows
FROM us WHERE f5 = '3.00' AND f8 = '3.00' AND d IS NOT NULL GROUP BY 1
"""


def lockdown_days(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct (state, day) lockdown days."""
    return distinct_days(lockdown_lines(spark, data_dir, country), ("state",))


def lockdown_episodes(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Maximal runs of consecutive lockdown days per state (start, end inclusive, days)."""
    return consecutive_runs(lockdown_days(spark, data_dir, country), ("state",))


_EPISODES_SQL = LINES_CTE + """
, days AS (SELECT DISTINCT f2 AS state, d FROM us WHERE f5 = '3.00' AND f8 = '3.00' AND d IS NOT NULL)
, runs AS (SELECT state, d, d - CAST(row_number() OVER (PARTITION BY state ORDER BY d) AS INTEGER) AS grp FROM days)
, episodes AS (SELECT state, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS days
               FROM runs GROUP BY state, grp)
"""

LOCKDOWN_EPISODES_SQL = _EPISODES_SQL + "SELECT state, start_date, end_date, days FROM episodes"


def longest_lockdown_streak(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per state: longest lockdown run, its first day, number of runs and of days."""
    return longest_run(lockdown_episodes(spark, data_dir, country), ("state",))


LONGEST_LOCKDOWN_STREAK_SQL = _EPISODES_SQL + """
SELECT state, CAST(max(days) AS INTEGER) AS longest_days,
       arg_min(start_date, (-days, start_date)) AS start_date,
       CAST(count(*) AS INTEGER) AS episodes, CAST(sum(days) AS INTEGER) AS lockdown_days
FROM episodes GROUP BY state
"""


def lockdown_overlap_with_state(
    spark: SparkSession, data_dir: str, state: str | None = None, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Lockdown days every other state shares with one state, and their Jaccard share.

    ``state`` defaults to the state with the most lockdown days (ties: the
    first in byte order). Each state's days meet only the one state's days
    (an equi-join on the day), so no state is paired with every other. Rows:
    state_a (the chosen state), state_b, common_days, jaccard; states with no
    common day are absent.
    """
    days = lockdown_days(spark, data_dir, country).select("state", "day")
    totals = days.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    if state is None:
        chosen = totals.orderBy(F.col("n").desc(), F.col("state").asc()).first()
    else:
        chosen = totals.where(F.col("state") == state).first()
    if chosen is None:
        return spark.createDataFrame([], "state_a string, state_b string, common_days bigint, jaccard double")
    state, anchor_total = chosen["state"], chosen["n"]
    anchor = days.where(F.col("state") == state).select("day")
    common = (
        days.where(F.col("state") != state)
        .join(anchor, "day")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("common_days"))
        .join(totals, "state")
    )
    union_days = F.col("n") + F.lit(anchor_total) - F.col("common_days")
    return common.select(
        F.lit(state).alias("state_a"),
        F.col("state").alias("state_b"),
        "common_days",
        (F.col("common_days") / union_days).cast("double").alias("jaccard"),
    )


LOCKDOWN_OVERLAP_WITH_STATE_SQL = LINES_CTE + """
, days AS (SELECT DISTINCT f2 AS state, d FROM us WHERE f5 = '3.00' AND f8 = '3.00' AND d IS NOT NULL)
, totals AS (SELECT state, count(*) AS n FROM days GROUP BY 1)
, anchor AS (SELECT state, n FROM totals ORDER BY n DESC, state LIMIT 1)
SELECT a.state AS state_a, b.state AS state_b, count(*) AS common_days,
       CAST(count(*) AS DOUBLE) / (max(tb.n) + max(a.n) - count(*)) AS jaccard
FROM anchor a JOIN days da ON da.state = a.state
JOIN days b ON b.d = da.d AND b.state <> a.state
JOIN totals tb ON tb.state = b.state
GROUP BY 1, 2
"""


def approx_episode_length_quantiles(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, accuracy: int = 10_000
) -> DataFrame:
    """Exact number of lockdown episodes; approximate p50, p90 and p99 of their lengths."""
    episodes = lockdown_episodes(spark, data_dir, country)
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return episodes.agg(F.count(F.lit(1)).alias("episodes"), q.alias("_q")).select(
        "episodes",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def date_coverage_gaps(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per state: first and last dated row, distinct days, and days in between without a row."""
    days = distinct_days(_dated_us(spark, data_dir, country=country), ("state",))
    span = F.date_diff(F.col("last_date"), F.col("first_date")) + 1
    return (
        days.groupBy("state")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count(F.lit(1)).cast("int").alias("distinct_days"),
        )
        .withColumn("missing_days", (span - F.col("distinct_days")).cast("int"))
    )


DATE_COVERAGE_GAPS_SQL = LINES_CTE + """
SELECT f2 AS state, min(d) AS first_date, max(d) AS last_date,
       CAST(count(DISTINCT d) AS INTEGER) AS distinct_days,
       CAST((max(d) - min(d) + 1) - count(DISTINCT d) AS INTEGER) AS missing_days
FROM us WHERE d IS NOT NULL GROUP BY 1
"""


def weekly_state_max_levels(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Highest numeric school and workplace level per state and Monday-based week."""
    rows = _dated_us(spark, data_dir, country=country)
    week_start = F.date_sub(F.next_day(F.col("day"), "Mon"), 7)
    return rows.groupBy("state", week_start.alias("week_start")).agg(
        F.max(numeric_level("school_closing")).alias("max_school"),
        F.max(numeric_level("workplace_closing")).alias("max_workplace"),
    )


WEEKLY_STATE_MAX_LEVELS_SQL = LINES_CTE + """
SELECT f2 AS state, CAST(date_trunc('week', d) AS DATE) AS week_start,
       max(CASE WHEN regexp_full_match(f5, '[0-9]+([.][0-9]+)?') THEN CAST(f5 AS DOUBLE) END) AS max_school,
       max(CASE WHEN regexp_full_match(f8, '[0-9]+([.][0-9]+)?') THEN CAST(f8 AS DOUBLE) END) AS max_workplace
FROM us WHERE d IS NOT NULL GROUP BY 1, 2
"""


def same_day_cohort_sizes(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per date: distinct states in the lockdown cohort and in the control cohort."""
    rows = _dated_us(spark, data_dir, country=country)
    per_state = rows.groupBy("day", "state").agg(
        F.max(is_cohort("lockdown").cast("int")).alias("in_lockdown"),
        F.max(is_cohort("control").cast("int")).alias("in_control"),
    )
    return per_state.groupBy(F.col("day").alias("date")).agg(
        F.sum("in_lockdown").cast("bigint").alias("lockdown_states"),
        F.sum("in_control").cast("bigint").alias("control_states"),
    )


SAME_DAY_COHORT_SIZES_SQL = LINES_CTE + """
SELECT d AS date,
       count(DISTINCT f2) FILTER (WHERE f5 = '3.00' AND f8 = '3.00') AS lockdown_states,
       count(DISTINCT f2) FILTER (WHERE f5 = '0.00' AND f8 = '0.00') AS control_states
FROM us WHERE d IS NOT NULL GROUP BY 1
"""


def current_state_days(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row per state and day: ``is_lockdown`` and ``is_control`` of its current line.

    The current line of a state-day is the one with the latest exported_at,
    then the greatest line text. The pick is a map-side combined ``max``, so
    a state-day exported many times costs one row per task in the shuffle.
    """
    rows = _dated_us(spark, data_dir, "exported_at", country=country)
    latest = rows.groupBy("state", "day").agg(
        F.max(F.struct("exported_at", "line", "school_closing", "workplace_closing")).alias("cur")
    )

    def cur_level(lvl: str):
        return (F.col("cur.school_closing") == lvl) & (F.col("cur.workplace_closing") == lvl)

    return latest.select("state", "day", cur_level("3.00").alias("is_lockdown"), cur_level("0.00").alias("is_control"))


def current_cohort_day_counts(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per state: days, and days whose latest exported line is lockdown or control."""
    return current_state_days(spark, data_dir, country).groupBy("state").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("is_lockdown"), 1)).alias("lockdown_days"),
        F.count(F.when(F.col("is_control"), 1)).alias("control_days"),
    )


CURRENT_COHORT_DAY_COUNTS_SQL = LINES_CTE + """
, cur AS (SELECT f2, d, arg_max(f5, (exported_at, line)) AS s, arg_max(f8, (exported_at, line)) AS w
          FROM us WHERE d IS NOT NULL GROUP BY f2, d)
SELECT f2 AS state, count(*) AS days,
       count(*) FILTER (WHERE s = '3.00' AND w = '3.00') AS lockdown_days,
       count(*) FILTER (WHERE s = '0.00' AND w = '0.00') AS control_days
FROM cur GROUP BY 1
"""


def cohort_state_month_matrix(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Days, lockdown days and control days per state and month (yyyyMM).

    Each state-day counts once, classified by its current line, so revisions
    do not double-count a day. This is the state-by-month panel a
    difference-in-differences comparison of the two cohorts starts from.
    """
    days = current_state_days(spark, data_dir, country)
    return days.groupBy("state", F.date_format("day", "yyyyMM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("is_lockdown"), 1)).alias("lockdown_days"),
        F.count(F.when(F.col("is_control"), 1)).alias("control_days"),
    )


COHORT_STATE_MONTH_MATRIX_SQL = LINES_CTE + """
, cur AS (SELECT f2, d, arg_max(f5, (exported_at, line)) AS s, arg_max(f8, (exported_at, line)) AS w
          FROM us WHERE d IS NOT NULL GROUP BY f2, d)
SELECT f2 AS state, strftime(d, '%Y%m') AS month, count(*) AS days,
       count(*) FILTER (WHERE s = '3.00' AND w = '3.00') AS lockdown_days,
       count(*) FILTER (WHERE s = '0.00' AND w = '0.00') AS control_days
FROM cur GROUP BY 1, 2
"""


def approx_distinct_dates_per_state(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct date texts per state of the country."""
    us = country_lines(spark, data_dir, country=country)
    return us.groupBy("state").agg(
        F.approx_count_distinct("date_stamp", rsd).cast("double").alias("est_distinct_days")
    )

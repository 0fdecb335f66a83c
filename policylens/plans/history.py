"""Jurisdictions over time: the gap-free daily panel and the versions of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import work_folder
from policylens.operators.revisions import current_dated_rows, merge_versions
from policylens.schema import MEASURE_COLUMNS, MEASURES
from policylens.sources.tables import policy_rows


def daily_policy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven levels of every jurisdiction on every day from its first to its last date.

    A level is known when its text is a digit from 0 to 4, alone or followed by
    '.' and zeros. A day without a known level carries the latest one before it.
    ``observed`` tells whether the day has a record of its own. The window sees
    one row per recorded day of a jurisdiction; missing days are added after it.
    """
    by_day = Window.partitionBy("country", "state").orderBy("day")
    levels = [
        F.last(F.when(F.col(m).rlike(r"\A[0-4](\.0+)?\z"), F.substring(m, 1, 1).cast("int")), ignorenulls=True)
        .over(by_day)
        .alias(m)
        for m in MEASURES
    ]
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    spans = current_dated_rows(policy_rows(spark, data_dir)).select("country", "state", "day", until.alias("until"), *levels)
    days = spans.withColumn("date", F.explode(F.sequence("day", "until")))
    return days.select("country", "state", "date", (F.col("date") == F.col("day")).alias("observed"), *MEASURES)


LATEST_FIRST_SQL = ", ".join(f"{c} IS NOT NULL DESC, {c} DESC" for c in MEASURE_COLUMNS)

DAILY_POLICY_PANEL_SQL = """
WITH ranked AS (
  SELECT *, coalesce(country, '') AS c, coalesce(state, '') AS s,
         row_number() OVER (PARTITION BY coalesce(country, ''), coalesce(state, ''), date_stamp
                            ORDER BY exported_at DESC, source_file DESC, {order}) AS rn
  FROM policy_rows
  WHERE regexp_full_match(date_stamp, '[0-9]{{8}}') AND try_strptime(date_stamp, '%Y%m%d') IS NOT NULL
), cur AS (
  SELECT c, s, CAST(try_strptime(date_stamp, '%Y%m%d') AS DATE) AS day, {levels} FROM ranked WHERE rn = 1
), days AS (
  SELECT c, s, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM cur GROUP BY 1, 2
)
SELECT days.c AS country, days.s AS state, days.date, cur.day IS NOT NULL AS observed, {filled}
FROM days LEFT JOIN cur ON cur.c = days.c AND cur.s = days.s AND cur.day = days.date
WINDOW w AS (PARTITION BY days.c, days.s ORDER BY days.date)
""".format(
    order=LATEST_FIRST_SQL,
    levels=", ".join(
        rf"CASE WHEN regexp_full_match({m}, '[0-4](\.0+)?') THEN CAST({m}[1] AS INTEGER) END AS {m}" for m in MEASURES
    ),
    filled=", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in MEASURES),
)


def policy_version_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of each jurisdiction-day with the time from which and until which it was current.

    The history is stored at ``table`` (a new folder by default) and returned as
    stored. Merging later exports closes versions and adds new ones; merging the
    same exports again changes nothing.
    """
    stored = merge_versions(spark, table or work_folder(spark, "policy-versions"), policy_rows(spark, data_dir))
    return stored.select("country", "state", "date_stamp", "valid_from", "valid_to", *MEASURE_COLUMNS)


POLICY_VERSION_HISTORY_SQL = """
WITH r AS (
  SELECT * REPLACE (coalesce(country, '') AS country, coalesce(state, '') AS state, coalesce(date_stamp, '') AS date_stamp)
  FROM policy_rows
), e AS (
  SELECT *, row({measures}) AS v FROM r
  QUALIFY row_number() OVER (PARTITION BY country, state, date_stamp, exported_at ORDER BY source_file DESC, {order}) = 1
), starts AS (
  SELECT * FROM e
  WINDOW w AS (PARTITION BY country, state, date_stamp ORDER BY exported_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT country, state, date_stamp, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY country, state, date_stamp ORDER BY exported_at) AS valid_to, {measures}
FROM starts
""".format(measures=", ".join(MEASURE_COLUMNS), order=LATEST_FIRST_SQL)

"""Queries that store their result: one-pass cohorts, a partitioned cohort
table, and the validation split of raw lines.

Each takes an optional output folder; without one it writes to a new folder
under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import work_folder
from policylens.operators.policy import cohort_name, filter_country_lines, parse_policy, project_cohort
from policylens.plans.common import LINES_CTE, lines_of
from policylens.plans.jobs import both_cohorts
from policylens.schema import DEFAULT_COUNTRY, MIN_FIELDS, POLICY_COLUMNS


def parse_policy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible line with its field count and the 26 positional policy columns."""
    return parse_policy(lines_of(spark, data_dir))


PARSE_POLICY_LINES_SQL = LINES_CTE + """
SELECT line, CAST(nf AS INTEGER) AS n_fields, {fields} FROM l
""".format(
    fields=", ".join(f"split_part(line, ',', {i + 1}) AS {c}" for i, c in enumerate(POLICY_COLUMNS))
)


def both_cohorts_one_pass(
    spark: SparkSession, data_dir: str, output: str | None = None, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Lockdown and control cohorts of the country, stored as text with one read of the lines.

    Writes ``<output>/lockdown`` and ``<output>/control``; returns the cohort rows.
    """
    base = output or work_folder(spark, "cohorts")
    return both_cohorts(spark, lines_of(spark, data_dir), f"{base}/lockdown", f"{base}/control", country)


BOTH_COHORTS_ONE_PASS_SQL = LINES_CTE + """
SELECT CASE WHEN f5 = '3.00' THEN 'lockdown' ELSE 'control' END AS cohort,
       {fields}
FROM l WHERE f0 = 'United States' AND nf >= 9
  AND ((f5 = '3.00' AND f8 = '3.00') OR (f5 = '0.00' AND f8 = '0.00'))
""".format(
    fields=", ".join(
        f"split_part(line, ',', {i + 1}) AS {c}"
        for i, c in [(2, "state"), (4, "date_stamp")]
        + [(i, POLICY_COLUMNS[i]) for i in (5, 7, 8, 10, 11, 13, 14, 16, 17, 19, 20, 22, 23, 25)]
    )
)


def write_cohort_table(cohorts: DataFrame, path: str) -> None:
    """Store cohort rows as Parquet partitioned by cohort and state.

    Rerunning replaces only the partitions the new rows fall in (dynamic
    partition overwrite). Rows are grouped per partition before writing, so each
    task writes few files, and Spark splits a heavy partition over several tasks.
    """
    (
        cohorts.hint("rebalance", F.col("cohort"), F.col("state"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cohort", "state")
        .parquet(path)
    )


def cohort_partitioned_export(
    spark: SparkSession, data_dir: str, output: str | None = None, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Store both cohorts as a partitioned table; return rows per stored partition.

    The empty state is stored in the default partition and reads back as null.
    """
    path = output or work_folder(spark, "cohort-table")
    parsed = parse_policy(filter_country_lines(lines_of(spark, data_dir), country))
    tagged = parsed.withColumn("cohort", cohort_name()).where(F.col("cohort").isNotNull())
    write_cohort_table(project_cohort(tagged, keep=("cohort",)), path)
    stored = spark.read.parquet(path)
    return stored.groupBy("cohort", "state").agg(F.count(F.lit(1)).alias("rows"))


COHORT_PARTITIONED_EXPORT_SQL = LINES_CTE + """
SELECT CASE WHEN f5 = '3.00' THEN 'lockdown' ELSE 'control' END AS cohort,
       nullif(f2, '') AS state, count(*) AS rows
FROM us WHERE (f5 = '3.00' AND f8 = '3.00') OR (f5 = '0.00' AND f8 = '0.00')
GROUP BY 1, 2
"""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when the cohort guard accepts the line) and ``accepted``."""
    parsed = parse_policy(lines, keep=tuple(c for c in lines.columns if c != "line"))
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.col("country") == "", F.lit("empty_country"))
    )
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def line_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split lines into accepted and quarantined by the cohort guard, storing both.

    Stores ``<output>/outcome=accepted`` (line_id, line) and
    ``<output>/outcome=quarantined`` (line_id, line, reason) in one write;
    returns (line_id, accepted, reason) for every line.
    """
    path = output or work_folder(spark, "quarantine")
    checked = validate_lines(lines_of(spark, data_dir, "line_id"))
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("quarantined"))
    checked.select("line_id", "line", "reason", outcome.alias("outcome")).write.mode(
        "errorifexists"
    ).partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("line_id", (F.col("outcome") == "accepted").alias("accepted"), "reason")


LINE_QUARANTINE_SQL = LINES_CTE + """
SELECT line_id, (nf >= 9 AND f0 <> '') AS accepted,
       CASE WHEN nf < 9 THEN 'too_few_fields' WHEN f0 = '' THEN 'empty_country' END AS reason
FROM l
"""

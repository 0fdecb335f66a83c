"""Queries on a quote-aware reading of the exports.

The stage jobs split at every comma, so a note holding a comma loses or
shifts a row. These read the exports as proper CSV records instead: quoted
fields keep their commas, quotes and newlines, and each file's header record
is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policylens.config import work_folder
from policylens.functions.fields import null_as_empty
from policylens.operators.policy import filter_cohort, filter_country
from policylens.operators.ranking import count_by_state, top_states
from policylens.operators.records import policy_records
from policylens.schema import DEFAULT_COUNTRY, POLICY_COLUMNS
from policylens.sources.tables import export_lines

# The typed table: the export file, then the 26 policy columns, all strings.
POLICY_TABLE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in POLICY_COLUMNS]
)


def quoted_csv_policy_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One typed row per CSV record of the exports, stored as Parquet with a fixed schema."""
    path = output or work_folder(spark, "policy-table")
    records = policy_records(export_lines(spark, data_dir))
    typed = records.select(*[F.col(f.name).cast(f.dataType) for f in POLICY_TABLE_SCHEMA.fields])
    typed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(POLICY_TABLE_SCHEMA).parquet(path)


def top10_control_states_quoted(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, k: int = 10
) -> DataFrame:
    """The flagship top ``k`` control states over quote-aware CSV records."""
    records = policy_records(export_lines(spark, data_dir))
    rows = filter_cohort(filter_country(records, country), "control")
    return top_states(count_by_state(rows.select(null_as_empty("state").alias("state"))), k)

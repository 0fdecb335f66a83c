"""Building blocks shared by the query plans, and the DuckDB forms of them.

The DuckDB SQL constants in the plan modules restate each query's result
independently of the DataFrame code, over the same tables registered as
views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.functions.fields import valid_date
from policylens.operators.policy import parse_policy, us_policy
from policylens.schema import DEFAULT_COUNTRY
from policylens.sources.tables import export_lines


def lines_of(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Visible export lines with column ``line`` and any ``extra`` columns."""
    return export_lines(spark, data_dir).select("line", *extra)


def parsed_lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Every visible line parsed into policy columns (all countries)."""
    return parse_policy(lines_of(spark, data_dir, *extra), keep=extra)


def country_lines(
    spark: SparkSession, data_dir: str, *extra: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Visible lines of one country, parsed into policy columns."""
    return us_policy(lines_of(spark, data_dir, *extra), country, keep=extra)


def dated(df: DataFrame) -> DataFrame:
    """Rows whose date_stamp is a real ``yyyyMMdd`` date, with DATE column ``day``."""
    return df.withColumn("day", valid_date("date_stamp")).where(F.col("day").isNotNull())


# DuckDB: visible export lines with the fields most queries use.
LINES_CTE = r"""
WITH l AS (
  SELECT line_id, source_file, byte_offset, exported_at, line,
         split_part(line, ',', 1) AS f0, split_part(line, ',', 3) AS f2,
         split_part(line, ',', 5) AS f4, split_part(line, ',', 6) AS f5,
         split_part(line, ',', 9) AS f8,
         CASE WHEN rtrim(line, ',') = '' THEN 0
              ELSE length(rtrim(line, ',')) - length(replace(rtrim(line, ','), ',', '')) + 1
         END AS nf,
         CASE WHEN regexp_full_match(split_part(line, ',', 5), '[0-9]{8}')
              THEN CAST(try_strptime(split_part(line, ',', 5), '%Y%m%d') AS DATE) END AS d
  FROM response_lines
  WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$')
), us AS (SELECT * FROM l WHERE f0 = 'United States')
"""

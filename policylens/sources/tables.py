"""Readers of the stored tables the jobs start from.

``response_lines`` holds the raw lines of the CSV exports as a text reader
sees them, one row per line, with the export file and its drop time.
``policy_rows`` holds exports already read as CSV with a header.
``cohort_lines`` and ``count_lines`` hold stored output of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policylens.functions.fields import is_visible_file


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def visible_rows(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows of files a Hadoop-style reader would read (names not starting '_' or '.')."""
    return df.where(is_visible_file(path_col))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines a reader of the export folder sees.

    Columns: line_id, source_file, byte_offset, exported_at, line. Lines of
    unfinished uploads and hidden files are left out.
    """
    return visible_rows(read_table(spark, data_dir, "response_lines"))


def policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_rows")


def cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cohort text lines, checksum and hidden files left out."""
    return visible_rows(read_table(spark, data_dir, "cohort_lines"))


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_lines")

"""Reading the given tables, and storing those that a job writes on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policylens.storage import stored

__all__ = ["stored", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")

"""Runs of consecutive calendar days (gaps and islands).

Days are first reduced to distinct (key, day) pairs, so a key's window holds
at most one row per calendar day of its history however many lines repeat
it; a heavy key costs its number of distinct days, not its number of lines.
Within a run, ``day - row_number`` is constant, which names the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, keys: tuple[str, ...], day: str = "day") -> DataFrame:
    return df.select(*keys, day).distinct()


def consecutive_runs(days: DataFrame, keys: tuple[str, ...], day: str = "day") -> DataFrame:
    """One row per maximal run of consecutive days of each key.

    Input: distinct (keys, day) rows. Output: keys, start_date, end_date,
    days (inclusive length).
    """
    order = Window.partitionBy(*keys).orderBy(day)
    tagged = days.withColumn("_run", F.date_sub(F.col(day), F.row_number().over(order)))
    return (
        tagged.groupBy(*keys, "_run")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .drop("_run")
    )


def longest_run(runs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per key: longest run (earliest when tied), number of runs and of days."""
    best = F.min(F.struct((-F.col("days")).alias("neg_days"), F.col("start_date").alias("start")))
    return runs.groupBy(*keys).agg(
        best.alias("_best"),
        F.count(F.lit(1)).cast("int").alias("episodes"),
        F.sum("days").cast("int").alias("lockdown_days"),
    ).select(
        *keys,
        (-F.col("_best.neg_days")).cast("int").alias("longest_days"),
        F.col("_best.start").alias("start_date"),
        "episodes",
        "lockdown_days",
    )

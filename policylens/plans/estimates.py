"""Approximate answers with stated error bounds.

Used to size deduplication, spot heavy states and get quick per-state
figures without exact distinct counting or full per-key state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.operators.policy import filter_cohort, us_policy
from policylens.plans.common import country_lines, lines_of
from policylens.schema import DEFAULT_COUNTRY


def heavy_hitters(df: DataFrame, key: str, support: float, tolerance: float) -> DataFrame:
    """Keys holding about ``support`` of the rows or more, with estimated entries.

    Spark's frequent-items sketch tracks a fixed number of keys, so memory doesn't
    depend on how many there are. A null key counts as ''.
    """
    most = int(1 / (support - 2 * tolerance)) + 1
    tracked = int(8 / tolerance)
    top = F.call_function("approx_top_k", F.coalesce(F.col(key), F.lit("")), F.lit(most), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("top"))
    return found.where(F.col("top.count") >= (support - tolerance) * F.col("n")).select(
        F.col("top.item").alias(key), F.col("top.count").cast("double").alias("est_entries")
    )


def approx_top_control_states(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    support: float = 0.05,
    tolerance: float = 0.005,
) -> DataFrame:
    """Control-cohort states holding at least ``support`` of the cohort (bounded memory).

    Estimates are within ``tolerance`` x N of the exact entries (N = cohort
    rows); no state below ``support - 2 x tolerance`` is reported.
    """
    control = filter_cohort(country_lines(spark, data_dir, country=country), "control")
    return heavy_hitters(control.select("state"), "state", support, tolerance)


def sampled_state_counts(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.01,
    seed: int = 20200101,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Control entries per state estimated from a random sample of the lines.

    A line is kept if its id's seeded hash falls in the lowest ``fraction``; the
    estimate scales the sampled count by ``1 / fraction``. The same seed gives the
    same rows, however the input is split.
    """
    place = F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1_000_000))
    sample = lines_of(spark, data_dir, "line_id").where(place < fraction * 1_000_000)
    control = filter_cohort(us_policy(sample, country), "control")
    return control.groupBy("state").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_entries")
    )

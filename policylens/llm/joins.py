"""Joins in which very many rows may share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when more than one row in so many holds it, so there are fewer heavy keys than this.
HEAVY_ONE_IN = 1000
SALTS = 64


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], dealt_by: list[str]) -> DataFrame:
    """``rows`` with what ``facts`` says of their keys.

    ``facts`` is a stored table with one row per key; its column ``copies`` says how
    many rows hold the key. Rows of a heavy key are dealt out to ``SALTS`` groups by the
    columns ``dealt_by``, and its facts are copied to each, so no task gets them all.
    """
    mark = F.xxhash64(*keys)
    total = facts.agg(F.sum("copies")).first()[0] or 0
    heavy = facts.filter((F.col("copies") > 1) & (F.col("copies") * HEAVY_ONE_IN > total))
    is_heavy = mark.isin([row[0] for row in heavy.select(mark).collect()])
    every_salt = F.when(is_heavy, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(is_heavy, F.pmod(F.xxhash64(*dealt_by), F.lit(SALTS)).cast("int")).otherwise(F.lit(0))
    return (
        rows.withColumn("_salt", salt)
        .join(facts.drop("copies").withColumn("_salt", F.explode(every_salt)), [*keys, "_salt"])
        .drop("_salt")
    )

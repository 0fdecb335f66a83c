"""Text sinks for the stage jobs.

All sinks use Spark's text writer, which writes values unchanged (the CSV
writer would trim spaces and quote empty values). Every sink fails when its
folder already exists (Spark's default save mode). Only the aggregated
counts and ranking are brought to one file; cohorts stay split per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.functions.text import cohort_line, counts_key, counts_line, ranking_line


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Rows unchanged, one line each; order, file names and file count are free."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_cohort(cohort: DataFrame, path: str) -> None:
    """Cohort rows in their text form ``state:date,<TAB>values``."""
    cohort.select(cohort_line().alias("value")).write.mode("errorifexists").text(path)


def write_single_text(rows: DataFrame, path: str, order_col: str = "position", text_col: str = "text") -> None:
    """Small, already aggregated rows as one text file, in ``order_col`` order."""
    (
        rows.repartition(1)
        .sortWithinPartitions(order_col)
        .select(F.col(text_col).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_counts(counts: DataFrame, path: str) -> None:
    """One counts file ordered by the state with its colon attached."""
    (
        counts.repartition(1)
        .sortWithinPartitions(counts_key())
        .select(counts_line().alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_ranking(ranking: DataFrame, path: str) -> None:
    """One ranking file in rank order: entries descending, state ascending."""
    (
        ranking.repartition(1)
        .sortWithinPartitions(F.col("entries").desc(), F.col("state").asc())
        .select(ranking_line().alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )

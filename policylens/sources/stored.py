"""Reading back the stored output of earlier runs.

A stored cohort line is ``<state>:<date>,<TAB><values>``; its state is the
text before the first ',' and then before the first ':' of that, so a state
holding ':' is cut there. A stored counts line is ``<state>:<TAB><count>``.
A count must be an optional '-' and digits within 64-bit range; a run with
any other count is rejected whole, since its counts cannot be trusted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.functions.text import cohort_line_state
from policylens.sources.files import read_lines

# White space around a count: every character up to U+0020, tabs included.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"
_WHOLE_NUMBER = r"^-?[0-9]+$"


def cohort_states(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``state`` row per stored cohort line."""
    return lines.select(cohort_line_state(line_col).alias("state"))


def read_cohort_states(spark: SparkSession, path: str) -> DataFrame:
    """States of the stored cohort folder at ``path``."""
    return cohort_states(read_lines(spark, path, keep_bom=False))


def parse_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``state``, ``count_text``, ``entries`` (null when bad) and ``bad``."""
    line = F.col(line_col)
    count_text = F.regexp_replace(F.split_part(line, F.lit(":"), F.lit(2)), _EDGE_SPACE, "")
    entries = F.when(count_text.rlike(_WHOLE_NUMBER), count_text.try_cast("bigint"))
    return (
        lines.withColumn("state", F.substring_index(line, ":", 1))
        .withColumn("count_text", count_text)
        .withColumn("entries", entries)
        .withColumn("bad", F.col("entries").isNull())
    )


def split_count_runs(
    lines: DataFrame, run_col: str = "run_folder", per_run: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split parsed count lines into (good rows, quarantine).

    A run with any bad count goes to the quarantine whole, reported by its
    first bad line with the reason; its other lines are not used. The bad
    runs are found by aggregating only the bad lines, then removed with an
    anti-join.

    ``per_run`` is a step, such as a ranking, that takes each run by itself. It
    sees the lines before the bad runs are removed: Spark can then cut a run
    with very many lines short in every task, where a join would first bring
    them all together.
    """
    parsed = parse_count_lines(lines)
    order_col = "line_id" if "line_id" in lines.columns else "line"
    quarantine = (
        parsed.where(F.col("bad"))
        .groupBy(run_col)
        .agg(F.min_by(F.col("line"), F.col(order_col)).alias("first_bad_line"))
        .withColumn("reason", F.lit("count is not a whole 64-bit number"))
    )
    counted = parsed.where(~F.col("bad"))
    if per_run:
        counted = per_run(counted)
    good = counted.join(quarantine.select(run_col), run_col, "left_anti")
    return good.drop("bad", "count_text"), quarantine


def read_state_counts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Counts files under ``path`` (one run per folder holding ``counts``).

    Returns (rows of good runs: run_folder, state, entries; quarantine).
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/counts/[^/]*$", 1).alias(
                "run_folder"
            ),
        )
    )
    good, quarantine = split_count_runs(lines)
    return good.select("run_folder", "state", "entries"), quarantine

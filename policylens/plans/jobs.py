"""The stage jobs and the staged run over folders of export files.

Stages, each writing its own folder under a base folder:

    country   lines of one country, unchanged           (no shuffle)
    lockdown  lockdown cohort text of the country lines (no shuffle)
    control   control cohort text of the country lines  (no shuffle)
    counts    control lines per state, one file         (one small shuffle)
    ranking   top ten of the counts, one file

Every stage writes to a hidden attempt folder under ``<base>/_attempts`` and
is moved into place only when Spark has written all of it, so a stage
folder either is complete or does not exist. A resumed run skips complete
stages, sets aside (never deletes) an incomplete folder left by another
writer, and redoes that stage and every stage that reads it. Any failure
raises, so the command-line entry exits non-zero and no later stage starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens import fs
from policylens.config import work_folder
from policylens.functions.text import cohort_line
from policylens.operators.policy import (
    filter_cohort,
    filter_country_lines,
    filter_well_formed,
    is_cohort,
    parse_policy,
    project_cohort,
)
from policylens.operators.ranking import count_by_state, top_states
from policylens.schema import COHORT_COLUMNS, DEFAULT_COUNTRY
from policylens.sinks.text import write_cohort, write_counts, write_lines, write_ranking
from policylens.sources.files import read_lines, text_lines, with_marks
from policylens.sources.stored import cohort_states, parse_count_lines

STAGES = ("country", "lockdown", "control", "counts", "ranking")

# The stage folders each stage reads.
READS = {
    "country": (),
    "lockdown": ("country",),
    "control": ("country",),
    "counts": ("control",),
    "ranking": ("counts",),
}


# Where a stored cohort keeps its rows, and their columns.
ROWS_FOLDER = "_rows"
COHORT_SCHEMA = ", ".join(f"{name} string" for name in COHORT_COLUMNS)


class StageFailed(RuntimeError):
    """A stage of a staged run failed; later stages were not started."""


def _require_absent(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if fs.exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def _attempt_folder(base_or_target: str, stage: str) -> str:
    parent = base_or_target.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/_attempts/{stage}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, attempt: str, target: str) -> None:
    if not fs.is_complete(spark, attempt):
        raise StageFailed(f"attempt {attempt} is incomplete")
    fs.rename(spark, attempt, target)


def _write_atomically(spark: SparkSession, target: str, stage: str, write) -> None:
    """Run ``write(folder)`` into a hidden attempt folder, then move it to ``target``."""
    _require_absent(spark, target)
    attempt = _attempt_folder(target, stage)
    write(attempt)
    _commit(spark, attempt, target)


# Stage transforms (DataFrame to DataFrame).


def country_extract(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Lines whose text before the first comma is exactly ``country``."""
    return filter_country_lines(lines, country)


def cohort_extract(lines: DataFrame, cohort: str) -> DataFrame:
    """Cohort rows of a country extract: guarded, filtered by level, projected."""
    return project_cohort(filter_cohort(filter_well_formed(parse_policy(lines)), cohort))


def stored_state_counts(cohort_text: DataFrame) -> DataFrame:
    """Entries per state of stored cohort lines (state cut at ':')."""
    return count_by_state(cohort_states(cohort_text))


def counts_to_ranking(counts_text: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of a stored counts file; a count that is not a whole number raises."""
    parsed = parse_count_lines(counts_text)
    checked = parsed.select(
        "state",
        F.when(F.col("bad"), F.raise_error(F.concat(F.lit("bad count line: "), F.col("line"))))
        .otherwise(F.col("entries"))
        .alias("entries"),
    )
    return top_states(checked, k)


def _read_ranking(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path, keep_bom=False)
    # A state may hold a tab; the count never does.
    entries = F.substring_index("line", "\t", -1)
    return lines.select(
        F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)").alias("state"),
        entries.cast("bigint").alias("entries"),
    )


# Jobs over folders.


def extract_country(spark: SparkSession, source: str, output: str, country: str = DEFAULT_COUNTRY) -> None:
    """Stage 1: copy the lines of one country from the export folder, unchanged."""
    lines = with_marks(text_lines(spark, source), matters=lambda first: country_extract(first, country))
    _write_atomically(spark, output, "country", lambda out: write_lines(country_extract(lines, country), out))


def extract_cohort(spark: SparkSession, country_dir: str, output: str, cohort: str) -> None:
    """Stages 2 and 3: store one cohort of a stored country extract as cohort text.

    The text can't tell where a state ends if the date holds a colon too. So the rows are
    kept beside it, for ``read_cohort``, in a folder that readers of text skip.
    """
    lines = read_lines(spark, country_dir, keep_bom=False)

    def write(out: str) -> None:
        rows = f"{out}-rows"
        cohort_extract(lines, cohort).write.parquet(rows)
        write_cohort(spark.read.schema(COHORT_SCHEMA).parquet(rows), out)
        fs.rename(spark, rows, f"{out}/{ROWS_FOLDER}")

    _write_atomically(spark, output, cohort, write)


def read_cohort(spark: SparkSession, cohort_dir: str) -> DataFrame:
    """Rows of a cohort stored by ``extract_cohort``, each field as the export had it."""
    return spark.read.schema(COHORT_SCHEMA).parquet(f"{cohort_dir}/{ROWS_FOLDER}")


def rank_cohort(spark: SparkSession, cohort_dir: str, counts_dir: str, ranking_dir: str, k: int = 10) -> DataFrame:
    """Stage 4: store per-state counts of a stored cohort, then the top ``k`` from those counts."""
    _require_absent(spark, counts_dir, ranking_dir)
    cohort_text = read_lines(spark, cohort_dir, keep_bom=False)
    _write_atomically(spark, counts_dir, "counts", lambda out: write_counts(stored_state_counts(cohort_text), out))
    counts_text = read_lines(spark, counts_dir, keep_bom=False)
    _write_atomically(spark, ranking_dir, "ranking", lambda out: write_ranking(counts_to_ranking(counts_text, k), out))
    return _read_ranking(spark, ranking_dir)


def stage_folders(base: str) -> dict[str, str]:
    base = base.rstrip("/")
    return {stage: f"{base}/{stage}" for stage in STAGES}


def _run_stage(spark: SparkSession, stage: str, source: str, folders: dict[str, str], country: str, k: int) -> None:
    try:
        if stage == "country":
            extract_country(spark, source, folders["country"], country)
        elif stage in ("lockdown", "control"):
            extract_cohort(spark, folders["country"], folders[stage], stage)
        elif stage == "counts":
            text = read_lines(spark, folders["control"], keep_bom=False)
            _write_atomically(spark, folders["counts"], "counts", lambda out: write_counts(stored_state_counts(text), out))
        elif stage == "ranking":
            text = read_lines(spark, folders["counts"], keep_bom=False)
            _write_atomically(spark, folders["ranking"], "ranking", lambda out: write_ranking(counts_to_ranking(text, k), out))
    except FileExistsError:
        raise
    except Exception as exc:
        raise StageFailed(f"stage {stage} failed: {exc}") from exc


def staged_run(spark: SparkSession, source: str, base: str, country: str = DEFAULT_COUNTRY, k: int = 10) -> DataFrame:
    """Run every stage in order under ``base``; fails if any stage folder exists.

    Returns the ranking file's rows (state, entries).
    """
    folders = stage_folders(base)
    _require_absent(spark, *folders.values())
    for stage in STAGES:
        _run_stage(spark, stage, source, folders, country, k)
    return _read_ranking(spark, folders["ranking"])


def resume_staged_run(
    spark: SparkSession, source: str, base: str, country: str = DEFAULT_COUNTRY, k: int = 10
) -> DataFrame:
    """Finish a staged run that stopped part-way, as if it had run once without stopping.

    A complete stage folder is kept unless a stage it reads was redone. A
    missing or incomplete stage is redone; an incomplete folder is moved
    aside under ``<base>/_attempts`` first, so nothing is deleted and no line
    is doubled.
    """
    folders = stage_folders(base)
    redone: set[str] = set()
    for stage in STAGES:
        target = folders[stage]
        stale = any(up in redone for up in READS[stage])
        if fs.is_complete(spark, target) and not stale:
            continue
        if fs.exists(spark, target):
            fs.rename(spark, target, _attempt_folder(target, f"set-aside-{stage}"))
        _run_stage(spark, stage, source, folders, country, k)
        redone.add(stage)
    return _read_ranking(spark, folders["ranking"])


def both_cohorts(
    spark: SparkSession,
    lines: DataFrame,
    lockdown_dir: str,
    control_dir: str,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Store the lockdown and control cohorts of ``lines`` with one read.

    One Spark write partitions the cohort text by cohort; each partition
    folder is then moved to its own target. Returns the stored cohort rows
    (cohort plus the cohort columns).
    """
    _require_absent(spark, lockdown_dir, control_dir)
    parsed = filter_well_formed(parse_policy(country_extract(lines, country)))
    tagged = parsed.withColumn(
        "cohort",
        F.when(is_cohort("lockdown"), F.lit("lockdown")).when(is_cohort("control"), F.lit("control")),
    ).where(F.col("cohort").isNotNull())
    once = work_folder(spark, "both-cohorts")
    project_cohort(tagged, keep=("cohort",)).write.parquet(once)
    rows = spark.read.parquet(once)
    attempt = _attempt_folder(lockdown_dir, "both-cohorts")
    rows.select(cohort_line().alias("value"), "cohort").write.partitionBy("cohort").text(attempt)
    if not fs.is_complete(spark, attempt):
        raise StageFailed("cohort write did not complete")
    for name, target in (("lockdown", lockdown_dir), ("control", control_dir)):
        part = f"{attempt}/cohort={name}"
        if not fs.exists(spark, part):
            fs.mkdirs(spark, part)
        fs.write_text(spark, f"{part}/{fs.SUCCESS_MARKER}", "")
        fs.rename(spark, part, target)
    return rows


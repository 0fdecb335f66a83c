"""Daily incremental run: process only export files not seen before, and take back faulty drops.

Layout under the base folder:

    lockdown/<run>/       cohort text appended by each run
    control/<run>/
    counts/               the current counts file
    ranking/              the current ranking file
    _records/run=<run>/   each stored line with its exact state and its drop time (Parquet)
    _manifest/<run>/      the export files each run processed (Parquet)
    _staging/<run>/       a run's outputs until they are in place
    _history/<run>/       what later runs replaced

A run stages all its outputs, then writes one commit marker that lists where they
belong; only after the marker do the staged folders move into place. A run that
fails before the marker changes nothing visible; one that stops after it is
completed by the next run. Counts come from all stored records, so they are right
even if an earlier counts file is gone; of the exports, a run reads only new ones.
"""

from __future__ import annotations

import datetime
import json
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens import fs
from policylens.config import work_folder
from policylens.functions.fields import is_visible_file
from policylens.functions.text import cohort_line
from policylens.operators.policy import (
    cohort_name,
    filter_country_lines,
    filter_well_formed,
    parse_policy,
    project_cohort,
)
from policylens.operators.ranking import count_by_state, top_states
from policylens.plans.jobs import _read_ranking
from policylens.schema import COHORT_LEVELS, DEFAULT_COUNTRY
from policylens.sinks.text import write_counts, write_ranking
from policylens.sources.files import text_lines, with_marks

COMMITTED = "_COMMITTED"
APPLIED = "_APPLIED"
RECORDS_SCHEMA = "state string, exported_at timestamp, value string, run string, cohort string"


def _folders(base: str) -> dict[str, str]:
    names = {name: f"_{name}" for name in ("records", "manifest", "staging", "history")}
    names |= {name: name for name in (*COHORT_LEVELS, "counts", "ranking")}
    return {name: f"{base.rstrip('/')}/{folder}" for name, folder in names.items()}


def _new_run() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _apply(spark: SparkSession, base: str, run: str) -> None:
    """Move a committed run's staged outputs into place; safe to repeat."""
    stage = f"{_folders(base)['staging']}/{run}"
    for staged, target in json.loads(fs.read_text(spark, f"{stage}/{COMMITTED}")):
        source, place = f"{stage}/{staged}", f"{base.rstrip('/')}/{target}"
        if fs.exists(spark, source):
            if fs.exists(spark, place):
                fs.rename(spark, place, f"{_folders(base)['history']}/{run}/{target}")
            fs.rename(spark, source, place)
    fs.write_text(spark, f"{stage}/{APPLIED}", run)


def _commit(spark: SparkSession, base: str, run: str, moves: dict[str, str]) -> None:
    """Make the staged outputs current: ``moves`` maps folders of the staging area to places under ``base``."""
    stage = f"{_folders(base)['staging']}/{run}"
    for staged in moves:
        if not fs.exists(spark, f"{stage}/{staged}"):  # a cohort without lines
            fs.mkdirs(spark, f"{stage}/{staged}")
        if not fs.is_complete(spark, f"{stage}/{staged}"):
            fs.write_text(spark, f"{stage}/{staged}/{fs.SUCCESS_MARKER}", "")
    fs.write_text(spark, f"{stage}/{COMMITTED}", json.dumps(list(moves.items())))
    _apply(spark, base, run)


def roll_forward(spark: SparkSession, base: str) -> None:
    """Finish every run that committed but did not move all its outputs."""
    staging = _folders(base)["staging"]
    for run in fs.list_names(spark, staging):
        stage = f"{staging}/{run}"
        if fs.exists(spark, f"{stage}/{COMMITTED}") and not fs.exists(spark, f"{stage}/{APPLIED}"):
            _apply(spark, base, run)


def _listed_form(uri: str) -> str:
    """A file URI as the file listing writes it (``scheme:/path``, not percent-encoded)."""
    parsed = urlparse(uri)
    path = unquote(parsed.path)
    return f"{parsed.scheme}://{parsed.netloc}{path}" if parsed.netloc else f"{parsed.scheme}:{path}"


def processed_files(spark: SparkSession, base: str) -> DataFrame:
    manifest = _folders(base)["manifest"]
    if not fs.list_names(spark, manifest):
        return spark.createDataFrame([], "path string")
    return spark.read.option("recursiveFileLookup", "true").parquet(manifest).select("path")


def export_files(spark: SparkSession, exports: str) -> DataFrame:
    """Paths of the visible export files (file listing only; contents are not read)."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(exports).select("path")
    )
    return listing.where(is_visible_file("path"))


def stored_records(spark: SparkSession, base: str) -> DataFrame:
    """All stored cohort lines: ``state``, ``exported_at``, ``value`` (the text), ``run``, ``cohort``."""
    records = _folders(base)["records"]
    if not fs.list_names(spark, records):
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return spark.read.schema(RECORDS_SCHEMA).parquet(records)


def _stage_ranking(records: DataFrame, stage: str, k: int) -> dict[str, str]:
    """Counts and ranking files of the control lines in ``records``."""
    counts = count_by_state(records.where(F.col("cohort") == "control"))
    write_counts(counts, f"{stage}/counts")
    write_ranking(top_states(counts, k), f"{stage}/ranking")
    return {"counts": "counts", "ranking": "ranking"}


def _stage_cohorts(records: DataFrame, stage: str, runs: list[str]) -> dict[str, str]:
    """Records and cohort text of whole runs (``records`` has all lines they are to hold)."""
    spark = records.sparkSession
    records.write.partitionBy("run", "cohort").parquet(f"{stage}/records")
    rows = spark.read.schema(RECORDS_SCHEMA).parquet(f"{stage}/records")
    rows.select("value", "run", "cohort").write.partitionBy("run", "cohort").text(f"{stage}/text")
    moves = {f"records/run={run}": f"_records/run={run}" for run in runs}
    return moves | {f"text/run={run}/cohort={c}": f"{c}/{run}" for run in runs for c in COHORT_LEVELS}


def incremental_run(spark: SparkSession, exports: str, base: str, country: str = DEFAULT_COUNTRY, k: int = 10) -> DataFrame:
    """Process the export files not yet processed; returns the current ranking (state, entries)."""
    p = _folders(base)
    roll_forward(spark, base)
    listing = export_files(spark, exports)
    if not fs.list_names(spark, p["manifest"]):
        # Nothing processed yet: read the whole folder. The manifest is the read's own
        # file list, fixed when the read is defined, so a file landing meanwhile waits.
        if listing.isEmpty():
            return spark.createDataFrame([], "state string, entries bigint")
        raw = text_lines(spark, exports)
        manifest = spark.createDataFrame([(_listed_form(x),) for x in raw.inputFiles()], "path string")
        manifest = manifest.where(is_visible_file("path"))
    else:
        # Only the files that landed since the last run (their paths are few).
        paths = [r.path for r in listing.join(processed_files(spark, base), "path", "left_anti").collect()]
        if not paths:
            return _read_ranking(spark, p["ranking"])
        manifest = spark.createDataFrame([(x,) for x in paths], "path string")
        raw = text_lines(spark, paths)

    run = _new_run()
    stage = f"{p['staging']}/{run}"
    lines = with_marks(raw, lambda first: filter_country_lines(first, country), ("line", "exported_at"))
    rows = filter_well_formed(parse_policy(filter_country_lines(lines, country), keep=("exported_at",)))
    rows = rows.withColumn("cohort", cohort_name()).where(F.col("cohort").isNotNull())
    rows = project_cohort(rows, keep=("exported_at", "cohort"))
    new = rows.select("state", "exported_at", cohort_line().alias("value"), F.lit(run).alias("run"), "cohort")
    moves = _stage_cohorts(new, stage, [run])
    staged = spark.read.schema(RECORDS_SCHEMA).parquet(f"{stage}/records")
    moves |= _stage_ranking(stored_records(spark, base).unionByName(staged), stage, k)
    manifest.write.parquet(f"{stage}/manifest")
    _commit(spark, base, run, moves | {"manifest": f"_manifest/{run}"})
    return _read_ranking(spark, p["ranking"])


def largest_control_drop(records: DataFrame) -> datetime.datetime | None:
    """Drop time with the most control lines, the latest of equals; None without control lines."""
    sizes = records.where(F.col("cohort") == "control").groupBy("exported_at").count()
    largest = sizes.orderBy(F.desc("count"), F.desc("exported_at")).select("exported_at").first()
    return largest and largest.exported_at


def withdraw_drop(spark: SparkSession, base: str, drop: datetime.datetime | None = None, k: int = 10) -> DataFrame:
    """Take the lines of one drop back out of the cohorts, counts and ranking under ``base``.

    A drop is all export files with one drop time; without ``drop``, it is the one
    with the most control lines. Only runs that stored lines of it are rewritten, and all
    changes become current at once. Its files still count as processed, so later runs
    don't bring it back. Withdrawing a drop that isn't there changes nothing.

    Returns a row per cohort and state: ``rows_before``, ``rows_withdrawn``, ``rows_after``.
    """
    roll_forward(spark, base)
    records = stored_records(spark, base)
    drop = drop or largest_control_drop(records)
    withdrawn = F.coalesce(F.col("exported_at") == F.lit(drop).cast("timestamp"), F.lit(False))
    counted = records.groupBy("cohort", "state").agg(
        F.count("*").alias("rows_before"), F.count_if(withdrawn).alias("rows_withdrawn")
    )
    report = work_folder(spark, "withdrawal")
    counted.withColumn("rows_after", F.col("rows_before") - F.col("rows_withdrawn")).write.parquet(report)

    runs = [row.run for row in records.where(withdrawn).select("run").distinct().collect()]
    if runs:
        run = _new_run()
        stage = f"{_folders(base)['staging']}/{run}"
        kept = records.where(~withdrawn)
        moves = _stage_cohorts(kept.where(F.col("run").isin(runs)), stage, runs)
        _commit(spark, base, run, moves | _stage_ranking(kept, stage, k))
    return spark.read.parquet(report)

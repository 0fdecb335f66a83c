"""CSV records from stored export lines, where a quoted note may span lines.

A line either starts a record or continues one whose quoted field is still
open. Whether a line leaves a quote open depends only on whether it starts
inside one, so each line is summarised by two booleans from two regular
expressions: the state after it when it starts outside a quote, and when it
starts inside. Such two-state maps compose associatively (constant, identity
or swap), so the state before every line is a prefix composition: first
within chunks of a file (bounded ranges of byte offsets, one sort each),
then across the chunks of a file. A file of any size is spread over many
tasks; no file or record is gathered whole except the lines of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policylens.functions.quoted import quoted_fields
from policylens.schema import POLICY_COLUMNS

# A quoted field that is closed, an unquoted field, and a quoted field left open to the end.
_CLOSED = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+'
_PLAIN = r'(?:[^",][^,]*+)?(?=,|$)'
_OPEN = r'"[^"]*+(?:""[^"]*+)*+$'

# Line starts outside a quote and ends inside one.
OPEN_FROM_OUTSIDE = rf"^(?:(?:{_CLOSED}|{_PLAIN}),)*+{_OPEN}"
# Line starts inside a quote and ends inside one (never closed, or reopened at the end).
OPEN_FROM_INSIDE = rf'^[^"]*+(?:""[^"]*+)*+(?:$|"[^,]*+(?:,(?:{_CLOSED}|{_PLAIN}))*+,{_OPEN})'

BOM = "﻿"

# Byte range of one chunk of a file for the prefix composition.
DEFAULT_CHUNK_BYTES = 64 * 1024 * 1024


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def _compose(window: Window, out_col: str, in_col: str, prefix: str) -> list[Column]:
    """Inclusive prefix summaries of the maps (out_col, in_col) along ``window``."""
    upto = window.rowsBetween(Window.unboundedPreceding, 0)
    const = F.col(out_col) == F.col(in_col)
    swap = F.col(out_col) & ~F.col(in_col)
    return [
        F.sum(swap.cast("int")).over(upto).alias(f"{prefix}_swaps"),
        F.last(F.when(const, F.col(out_col)), ignorenulls=True).over(upto).alias(f"{prefix}_const"),
        F.max(F.when(const, F.col("_pos"))).over(upto).alias(f"{prefix}_const_pos"),
    ]


def _apply(const: Column, swaps_since: Column, start: Column) -> Column:
    """State after a composed map: the last constant (or the start), flipped by later swaps."""
    return F.coalesce(const, start) != _odd(F.coalesce(swaps_since, F.lit(0)))


def record_starts(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Adds ``record_offset`` (byte offset of the first line of the line's record) and
    ``whole_record`` (the line is a record by itself).

    Input columns: source_file, byte_offset, line. Every line-level value is
    computed in one window pass for both possible states at the start of its
    chunk; one join with the per-chunk result then picks the right one.
    """
    has_quote = F.col("line").contains('"')
    base = lines.select(
        "source_file",
        "byte_offset",
        "line",
        F.floor(F.col("byte_offset") / chunk_bytes).alias("chunk"),
        # A line without a quote leaves the state as it was: no regex needed.
        F.when(has_quote, F.col("line").rlike(OPEN_FROM_OUTSIDE)).otherwise(F.lit(False)).alias("f_out"),
        F.when(has_quote, F.col("line").rlike(OPEN_FROM_INSIDE)).otherwise(F.lit(True)).alias("f_in"),
    )
    in_chunk = Window.partitionBy("source_file", "chunk").orderBy("byte_offset")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_pos", F.row_number().over(in_chunk)).select(
        "*", *_compose(in_chunk, "f_out", "f_in", "c")
    )
    # Swaps counted up to and including the last constant map of the prefix.
    local = local.withColumn(
        "c_swaps_at_const",
        F.last(F.when(F.col("_pos") == F.col("c_const_pos"), F.col("c_swaps")), ignorenulls=True).over(upto),
    )
    since = F.col("c_swaps") - F.coalesce(F.col("c_swaps_at_const"), F.lit(0))
    local = local.withColumn("after_out", _apply(F.col("c_const"), since, F.lit(False))).withColumn(
        "after_in", _apply(F.col("c_const"), since, F.lit(True))
    )
    # State before each line, for a chunk that starts outside (_out) or inside (_in) a quote.
    for hyp, start_state in (("out", False), ("in", True)):
        before = F.when(F.col("_pos") == 1, F.lit(start_state)).otherwise(F.lag(f"after_{hyp}").over(in_chunk))
        local = local.withColumn(f"before_{hyp}", before).withColumn(
            f"start_{hyp}", F.when(~F.col(f"before_{hyp}"), F.col("byte_offset"))
        )
    local = local.select(
        "*",
        *[F.last(f"start_{h}", ignorenulls=True).over(upto).alias(f"open_start_{h}") for h in ("out", "in")],
        *[F.lead(f"before_{h}").over(in_chunk).alias(f"next_before_{h}") for h in ("out", "in")],
    )

    # Per chunk: its composed map and its last record start under each hypothesis.
    chunks = local.groupBy("source_file", "chunk").agg(
        F.max(F.struct("byte_offset", "after_out", "after_in")).alias("_last"),
        F.max("start_out").alias("last_start_out"),
        F.max("start_in").alias("last_start_in"),
    ).select(
        "source_file",
        "chunk",
        F.col("_last.after_out").alias("m_out"),
        F.col("_last.after_in").alias("m_in"),
        "last_start_out",
        "last_start_in",
    )
    by_chunk = Window.partitionBy("source_file").orderBy("chunk")
    chunks = chunks.withColumn("_pos", F.row_number().over(by_chunk)).select(
        "*", *_compose(by_chunk, "m_out", "m_in", "k")
    )
    chunks = chunks.withColumn(
        "k_swaps_at_const",
        F.last(F.when(F.col("_pos") == F.col("k_const_pos"), F.col("k_swaps")), ignorenulls=True).over(
            by_chunk.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    k_since = F.col("k_swaps") - F.coalesce(F.col("k_swaps_at_const"), F.lit(0))
    chunks = chunks.withColumn("inside_after", _apply(F.col("k_const"), k_since, F.lit(False)))
    chunks = chunks.withColumn(
        "chunk_start_inside", F.coalesce(F.lag("inside_after").over(by_chunk), F.lit(False))
    )
    chunks = chunks.withColumn(
        "last_start",
        F.when(F.col("chunk_start_inside"), F.col("last_start_in")).otherwise(F.col("last_start_out")),
    ).withColumn(
        # A record may begin in an earlier chunk: the last start of the chunks before.
        "carried",
        F.last("last_start", ignorenulls=True).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("source_file", "chunk", "chunk_start_inside", "carried")

    joined = local.join(chunks, ["source_file", "chunk"])

    def pick(name: str) -> Column:
        return F.when(F.col("chunk_start_inside"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))

    inside_before = pick("before")
    whole = ~inside_before & ~F.coalesce(pick("next_before"), F.lit(True))
    return joined.select(
        "source_file",
        "byte_offset",
        "line",
        F.coalesce(pick("open_start"), F.col("carried")).alias("record_offset"),
        whole.alias("whole_record"),
    )


def csv_records(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """One row per record: source_file, record_offset and its text (lines joined by newlines).

    A leading byte-order mark of a file is dropped.
    """
    tagged = record_starts(lines, chunk_bytes).withColumn(
        "line",
        F.when(F.col("byte_offset") == 0, F.regexp_replace("line", "^" + BOM, "")).otherwise(F.col("line")),
    )
    # Only the lines of records that may span lines are gathered per record.
    single = tagged.where(F.col("whole_record")).select(
        "source_file", "record_offset", F.col("line").alias("record")
    )
    grouped = tagged.where(~F.col("whole_record")).groupBy("source_file", "record_offset").agg(
        F.array_sort(F.collect_list(F.struct("byte_offset", "line"))).alias("_parts")
    )
    spanning = grouped.select(
        "source_file",
        "record_offset",
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"),
    )
    return single.unionByName(spanning)


def policy_records(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Records after each file's header, as source_file and the 26 policy columns.

    Empty records are skipped; an empty or missing field is null; notes
    keep their commas, quotes and newlines.
    """
    records = csv_records(lines, chunk_bytes).where(
        (F.col("record_offset") > 0) & (F.col("record") != "")
    )
    parsed = records.select("source_file", quoted_fields("record").alias("_f"))
    return parsed.select(
        "source_file",
        *[F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(c) for i, c in enumerate(POLICY_COLUMNS)],
    )

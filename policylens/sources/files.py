"""Reading a folder tree of export files as a bag of text lines.

Spark's text source splits large files across tasks and skips files whose
names start with '_' or '.', as a Hadoop text reader does. Its line reader
drops a UTF-8 byte-order mark at the start of a file, so a marked first line
looks like an unmarked one. ``with_marks`` puts the marks back while the text
is read; only the heads of the files are looked at beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.functions.fields import is_visible_file

BOM = "﻿"
_BOM_BYTES = BOM.encode("utf-8")
FILES_PER_TASK = 200


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``line``, ``file_path`` and ``exported_at`` (the file's drop time) of the visible files at or below ``paths``."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("exported_at"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
        .where(is_visible_file("file_path"))
    )


def _open(uri: str):
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    from pyarrow import fs as pafs

    if parsed.scheme in ("s3a", "s3n"):
        uri = "s3" + uri[len(parsed.scheme):]
    filesystem, rel = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(rel)


def marked_first_line(uri: str) -> str | None:
    """First line of a file that starts with a byte-order mark, without it; None for other files."""
    with _open(uri) as fh:
        if fh.read(len(_BOM_BYTES)) != _BOM_BYTES:
            return None
        head = b""
        while b"\n" not in head and (more := fh.read(1 << 16)):
            head += more
    return head.split(b"\n", 1)[0].decode("utf-8", "replace")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = pa.array([marked_first_line(uri) for uri in batch["file_path"].to_pylist()], pa.string())
        found = pa.RecordBatch.from_arrays([batch["file_path"], first], ["file_path", "line"])
        yield found.filter(first.is_valid())


def _put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the mark to the first of the lines that follow each other with the same ``marked_file``."""
    before = None
    for batch in batches:
        if not len(batch):
            continue
        own = batch["marked_file"]
        files = own.fill_null(0).to_numpy()
        first = (files != np.concatenate(([before or 0], files[:-1]))) & own.is_valid().to_numpy(zero_copy_only=False)
        before = files[-1]
        lines = batch["line"]
        if first.any():
            lines = pc.if_else(pa.array(first), pc.binary_join_element_wise(BOM, lines, ""), lines)
        names = [name for name in batch.schema.names if name not in ("line", "marked_file")]
        yield pa.RecordBatch.from_arrays([lines, *[batch[name] for name in names]], ["line", *names])


def with_marks(
    raw: DataFrame, matters: Callable[[DataFrame], DataFrame] | None = None, keep: tuple[str, ...] = ("line",)
) -> DataFrame:
    """Columns ``keep`` of ``text_lines``, exactly as stored: a file's byte-order mark stays on its first line.

    ``matters`` filters lines as the caller will. Marks on lines that it drops either
    way are not put back, and without others the text never leaves Spark's own reader.
    """
    spark = raw.sparkSession
    ship_package(spark)
    paths = raw.inputFiles()
    heads = (
        spark.createDataFrame([(path,) for path in paths], "file_path string")
        .where(is_visible_file("file_path"))
        .repartition(1 + len(paths) // FILES_PER_TASK)
        .mapInArrow(_probe, "file_path string, line string")
    )
    heads = matters(heads) if matters else heads
    # A listed path has an empty host where the lines' own has none: file:///x, file:/x.
    marked = [row.file_path.replace(":///", ":/", 1) for row in heads.select("file_path").collect()]
    if not marked:
        return raw.select(*keep)
    file = F.when((F.col("block_start") == 0) & F.col("file_path").isin(marked), F.xxhash64("file_path"))
    return raw.select(*keep, file.alias("marked_file")).mapInArrow(_put_back, raw.select(*keep).schema)


def read_lines(spark: SparkSession, path: str, keep_bom: bool = True) -> DataFrame:
    """All lines of the visible files under ``path`` (recursively), as column ``line``.

    Lines are unchanged: no trimming, empty lines kept, repeats kept. With
    ``keep_bom`` a file's leading byte-order mark stays on its first line; outputs of
    this library's own jobs have none and are read without.
    """
    raw = text_lines(spark, path)
    return (with_marks(raw) if keep_bom else raw).select("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a small single-file output with their 1-based place in the file (position, line).

    Meant for the one-file counts and ranking outputs: the numbering runs in
    one task over the file's lines, in file order.
    """
    lines = read_lines(spark, path, keep_bom=False).withColumn("_id", F.monotonically_increasing_id())
    return lines.select(F.row_number().over(Window.orderBy("_id")).alias("position"), "line")

"""Export files read as proper quoted CSV with a fixed schema.

Notes may hold commas, doubled quotes and newlines inside quotes, so a
record may span lines. Spark's CSV source in ``multiLine`` mode parses such
files; the schema is given, never inferred. A multi-line file is read by one
task (it cannot be split safely), so exports should stay file-sized.

On well-formed CSV it gives the same rows as ``operators.records.policy_records``,
which reads the stored lines instead and splits files across tasks. The two
differ on malformed quoting: text after a closing quote, and a quote left
open to the end of the file, keep their quote characters here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policylens.functions.fields import is_visible_file
from policylens.schema import POLICY_COLUMNS

# Exports carry 38 fields; spare trailing columns absorb longer rows.
EXPORT_FIELD_COUNT = 38
_SPARE = 64

CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in POLICY_COLUMNS]
    + [
        T.StructField(f"extra_{i}", T.StringType(), True)
        for i in range(len(POLICY_COLUMNS), EXPORT_FIELD_COUNT + _SPARE)
    ]
)


def read_policy_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV record under ``path``: source_file and the 26 policy columns.

    Empty fields are null; text is not trimmed; the header record of each
    file is dropped.
    """
    df = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in POLICY_COLUMNS],
    ).where(is_visible_file("source_file"))

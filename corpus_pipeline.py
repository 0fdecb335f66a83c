"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir): the documents that the stage before kept, and
the folder of the tables. What it returns is stored and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policylens.llm.decontamination import drop_contaminated
from policylens.llm.language import keep_known_languages
from policylens.llm.near_duplicates import keep_one_of_each
from policylens.llm.packing import pack_sequences
from policylens.llm.secret_scan import redact_documents
from policylens.llm.storage import stored, table

STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_documents),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

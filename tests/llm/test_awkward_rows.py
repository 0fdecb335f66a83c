"""Repeated rows and columns whose names clash with those that the operators add. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from policylens.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from policylens.llm.nearest import top_k
from policylens.llm.secret_scan import redact_documents, scan
from policylens.llm.sharding import shard_rows

SECRET = "password = hunter22x"
DOCUMENTS = "doc_id long, text string, n_chars long, findings string, blob string, _id string"


def test_redaction_keeps_every_row_once(spark):
    texts = [(1, SECRET), (1, SECRET), (1, "no secret"), (2, None), (3, ""), (4, f"a {SECRET} b")]
    rows = [(i, text, len(text or ""), "f", "b", "x") for i, text in texts]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    redacted = redact_documents(spark, documents, "")
    assert redacted.columns == documents.columns
    got = Counter((r.doc_id, r.text, r.n_chars, r.findings) for r in redacted.collect())
    assert got == Counter(
        [(1, "[SECRET]", 8, "f")] * 2
        + [(1, "no secret", 9, "f"), (2, None, 0, "f"), (3, "", 0, "f"), (4, "a [SECRET] b", 12, "f")]
    )


def test_scan_replaces_columns_of_its_own_names(spark, tmp_path):
    documents = spark.createDataFrame([(1, SECRET, 0, "f", "b", "x")], DOCUMENTS)
    found = scan(documents, "text", f"{tmp_path}/ledger").first()
    assert len(found.blob) == 64 and found.findings[0].kind == "assign" and found["_id"] == "x"


def test_repeated_documents_get_one_class_row_each_and_one_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (5, text), (7, text), (8, "something else that nobody copied at all"), (9, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    classes = Counter((r.doc_id, r.class_id) for r in near_duplicate_classes(documents).collect())
    assert classes == {(5, 5): 2, (7, 5): 1, (8, 8): 1, (9, 9): 1}
    assert sorted(r.doc_id for r in keep_one_of_each(spark, documents, "").collect()) == [5, 8, 9]


def test_a_repeated_query_keeps_all_its_neighbours(spark):
    rows = [(i, [i, 1], 0) for i in range(8)] + [(0, [0, 1], 0)] * 2
    vectors = spark.createDataFrame(rows, "id long, cells array<long>, low long")
    got = top_k(vectors.withColumn("cells", F.transform("cells", lambda x: x + 1)), "id = 0", 5).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"])] == [(i, 8 - i) for i in range(1, 6)]


def test_sharding_replaces_columns_of_its_own_names(spark):
    rows = [(i // 2, "c", "old", "r") for i in range(40)]
    sharded = shard_rows(spark.createDataFrame(rows, "key long, cell string, shard string, first_rank string"), "key")
    assert sharded.columns == ["key", "cell", "first_rank", "shard", "slot"]
    assert Counter(r.shard for r in sharded.collect()) == dict.fromkeys(range(8), 5)

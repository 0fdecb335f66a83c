"""Operators that compare or place all rows of a table, against brute force over small tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from policylens.llm import decontamination, near_duplicates, nearest, sharding

WORDS = [a + b for a in "b d f g k l m n p r s t".split() for b in "a e i o u an en in on un".split()]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCUMENT)


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(1)
    texts, classes = [], []
    for group in range(12):
        own = prose(rng, 150)
        for copy in range(4):
            near = own.copy()
            if copy > 1:
                near[10 * copy] = "changed"
            texts.append(" ".join(near) if copy != 1 else " ".join(near).upper() + "!")
            classes.append(4 * group)
    for odd in (None, "", "!!", "two words"):
        classes.append(len(texts))
        texts.append(odd)
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(classes))


def test_near_copies_are_found_among_many_texts_of_the_same_form(spark):
    rng = random.Random(5)
    form = prose(rng, 200)
    texts = []
    for _ in range(600):
        shared = prose(rng, 9)
        texts += [" ".join(form + shared + prose(rng, 17)) for _ in range(2)]
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_no_documents_have_no_classes(spark):
    assert near_duplicates.near_duplicate_classes(documents(spark, ["x"]).limit(0)).collect() == []


def test_benchmark_passages_are_found_inside_documents(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (8, 20, 60, 4)]
    items[1][10:15] = items[1][:5]  # a shingle that repeats
    edited = items[2].copy()
    edited[0] = "other"
    texts = [None, "", " ".join(prose(rng, 300))]
    texts += [" ".join(prose(rng, 50) + item + prose(rng, 30)) for item in (*items[:2], edited, items[3])]
    texts.append(". ".join(items[0]).upper())
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(3, 0, 50), (4, 1, 50), (5, 2, 50), (7, 0, 0)}
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def brute_leaks(texts, items):
    """Items with a similar window, and the best similarity, from all windows of all texts."""

    def counted(own):
        return Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))

    best = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            for start in range(max(1, len(text) - len(item) + 1)):
                left, right = counted(text[start : start + len(item)]), counted(item)
                common = (left & right).total()
                similarity = common / max(1, (left | right).total())
                if similarity >= 0.8:
                    best[doc_id, item_id] = max(best.get((doc_id, item_id), 0), similarity)
    return best


def test_changed_passages_are_found_as_by_brute_force(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (9, 30, 60, 61, 120)]
    items[3][20:40] = items[3][:20]
    texts = []
    for item in items:
        half, cut = len(item) // 2, rng.randrange(len(item))
        changed = [item, item[half:] + item[:half], item[:cut] + ["new"] + item[cut:], item[:cut] + item[cut + 1 :]]
        changed += [item[:cut] + ["x", "y"] + item[cut + 2 :], item[4:], item[: -len(item) // 9], item[:half] * 2]
        texts += [prose(rng, rng.randint(0, 40)) + own + prose(rng, rng.randint(0, 9)) for own in changed]
        texts += changed
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    expected = brute_leaks(texts, items)
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == {k: round(v, 9) for k, v in expected.items()}
    assert len(expected) > 40


def test_top_k_matches_brute_force(spark):
    rng = random.Random(4)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(120)] + [[0.5] * 6] * 30
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "id long, v array<double>")
    cells = rows.select("id", nearest.cells("v").alias("cells")).filter("cells is not null")
    found = nearest.top_k(cells, "id % 10 = 0").orderBy("query_id", "rank").collect()
    grid = np.floor(256 * np.array(vectors)).astype(int)
    expected = []
    for query in range(0, len(vectors), 10):
        others = sorted((-int(grid[query] @ grid[i]), i) for i in range(len(vectors)) if i != query)[:5]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(others)]
    assert [tuple(r) for r in found] == expected


def test_fewer_candidates_than_k(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "id long, cells array<long>")
    assert [tuple(r) for r in nearest.top_k(rows, "id = 0").collect()] == [(0, 1, 1, -5)]


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).selectExpr("id as doc_id", "cast(null as string) as slot_name")
    found = sharding.shard_rows(rows, "doc_id").collect()
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == 1003 and sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.shard_rows(rows, "doc_id", n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_pipeline_runs_over_awkward_documents(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    given = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = packed.select("doc_id").distinct()
    assert 0.8 * given.count() < kept.count() < given.count()
    assert kept.join(given.filter("text is null"), "doc_id").isEmpty()


def test_scoring_of_many_queries_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BROADCAST_BYTES", 0, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    vectors = spark.range(400).selectExpr("id", "array(id, id % 7, 1L) AS cells")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = nearest._paired(nearest._blocks(vectors, 100), nearest._blocks(vectors, 10))
        met = pairs.select("q_ids", "ids", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    queries, candidates = {r.q_ids for r in met}, {r.ids for r in met}
    assert len(met) == len({(r.q_ids, r.ids) for r in met}) == len(queries) * len(candidates)
    assert len(candidates) >= 40 and len({r.task for r in met}) > 2

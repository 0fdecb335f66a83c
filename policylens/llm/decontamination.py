"""Finds benchmark passages in documents, by SimHash windows and exact similarity.

A document is read in windows of as many words as a benchmark item has. A window that
is similar enough to an item holds most of its five-word shingles, in whatever order. So
all windows that do are taken, and no others need to be. Their SimHash fingerprints and
the items' are cut into one more block than they may differ in bits, so every fingerprint
within that radius shares a block with its item and is found. The weighted similarity
of the shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.llm.storage import stored, table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprints of texts at the threshold differ in 10 of 64 bits, give or take 3.
RADIUS = 24
FINGERPRINT_BITS = 64
# Of n shingles, a similar window may miss n / 9; every fourth of its positions still has one of the item's.
LONGEST_STEP = 4


def words(text: Column) -> Column:
    """Lower-case words; anything but letters and digits separates them."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(own: Column, step: int = 1) -> Column:
    """Numbers of the shingles that start at every ``step``-th word; none for fewer than five words."""
    last = F.size(own) - SHINGLE_WORDS

    def number(start: Column) -> Column:
        return F.xxhash64(*[F.get(own, start + i) for i in range(SHINGLE_WORDS)])

    none = F.array().cast("array<bigint>")
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(step)), number)).otherwise(none)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def fingerprint(numbers: Column) -> Column:
    """SimHash: each bit as most of the shingles have it. Repeats weigh as often as they occur."""

    def bit(place: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda n, x: n + F.getbit(x, place) * 2 - 1) > 0

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        F.lit(0).cast("long"),
        lambda found, place: F.when(
            bit(place), found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
        ).otherwise(found),
    )


def blocks(print_: Column) -> Column:
    """The fingerprint in ``RADIUS + 1`` blocks with their places."""
    count = RADIUS + 1
    ends = [i * FINGERPRINT_BITS // count for i in range(count + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("place"),
                F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("bits"),
            )
            for i, (low, high) in enumerate(zip(ends, ends[1:]))
        ]
    )


def weighted_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two lists of shingles, each weighing as often as it occurs."""

    def occurrences(numbers: Column, x: Column) -> Column:
        return F.size(F.filter(numbers, lambda y: y == x))

    plain = (F.size(F.array_distinct(left)) == F.size(left)) & (F.size(F.array_distinct(right)) == F.size(right))
    common = F.when(plain, F.size(F.array_intersect(left, right))).otherwise(
        F.aggregate(
            F.array_intersect(left, right),
            F.lit(0),
            lambda n, x: n + F.least(occurrences(left, x), occurrences(right, x)),
        )
    )
    return common / (F.size(left) + F.size(right) - common)


def full_windows(places: Column, size: Column, least: Column) -> Column:
    """Starts of all windows of ``size`` places that hold at least ``least`` of the sorted ``places``."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(places) - least),
        lambda i: F.struct(
            (F.get(places, i + least - 1) - size + 1).alias("first"), F.get(places, i).alias("last")
        ),
    )
    runs = F.filter(runs, lambda run: run["first"] <= run["last"])
    starts = F.flatten(F.transform(runs, lambda run: F.sequence(run["first"], run["last"])))
    return F.when(F.size(places) >= least, F.array_distinct(starts)).otherwise(F.array().cast("array<int>"))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``start``, ``n_words``, ``similarity``.

    One row for each document and item, with the most similar window (the first, if
    several are); ``start`` counts words from 0. A document shorter than the item is a
    window as a whole. Null texts hold nothing, and items of fewer than five words have no
    shingle and are never found. Rows that repeat an id count as versions of one
    document or item. Other columns are ignored.
    """
    items = stored(
        benchmark.select("item_id", words(F.col("text")).alias("own"))
        .filter(F.size("own") >= SHINGLE_WORDS)
        .select("item_id", F.size("own").alias("n_words"), shingles(F.col("own")).alias("item_shingles"))
        .withColumn("item_print", fingerprint(F.col("item_shingles"))),
        "benchmark-items",
    )
    shortest = items.agg(F.min(F.size("item_shingles"))).first()[0]
    step = min(LONGEST_STEP, shortest or 1)
    marks = stored(items.select("item_id", F.explode("item_shingles").alias("number")).distinct(), "benchmark-shingles")

    # Documents with any shingle of any item, and all their shingles.
    seen = documents.select(
        "doc_id", F.explode(once(words(F.col("text")), lambda w: shingles(w, step))).alias("number")
    )
    touched = stored(seen.join(marks.select("number").distinct(), "number").select("doc_id").distinct(), "touched-documents")
    texts = stored(
        documents.select("doc_id", "text")
        .join(touched, "doc_id")
        .select("doc_id", once(words(F.col("text")), lambda w: shingles(w)).alias("own"))
        .distinct()
        .withColumn("version", F.xxhash64("own")),
        "touched-shingles",
    )
    key = ["doc_id", "version", "item_id"]
    shared = texts.select("doc_id", "version", F.size("own").alias("n_own"), F.posexplode("own").alias("at", "number"))
    shared = shared.join(marks, "number").groupBy(*key, "n_own").agg(F.sort_array(F.collect_list("at")).alias("places"))

    # Similar enough are windows whose common shingles reach this share of both sides' sum.
    share = SIMILARITY / (1 + SIMILARITY)
    n_item = F.size("item_shingles")
    size = F.least(n_item, F.col("n_own"))
    least = F.ceil(share * (n_item + size) - 1e-9).cast("int")
    starts = F.transform(
        full_windows(F.col("places"), size, least), lambda s: F.greatest(F.lit(0), F.least(s, F.col("n_own") - size))
    )
    spots = shared.join(items, "item_id").select(*key, size.alias("size"), F.explode(F.array_distinct(starts)).alias("start"))
    windows = spots.join(texts, ["doc_id", "version"]).select(
        *key, "start", F.slice("own", F.col("start") + 1, F.col("size")).alias("shingles")
    )
    windows = stored(windows.withColumn("print", fingerprint(F.col("shingles"))), "windows")

    near = windows.select(*key, "start", "print", F.explode(blocks(F.col("print"))).alias("block")).join(
        items.select("item_id", "item_print", F.explode(blocks(F.col("item_print"))).alias("block")),
        ["item_id", "block"],
    )
    near = (
        near.filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*key, "start").distinct()
    )
    checked = (
        near.join(windows, [*key, "start"])
        .join(items, "item_id")
        .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
        .filter(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    return (
        checked.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.similarity")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = contaminated(documents, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)

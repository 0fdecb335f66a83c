"""Near-duplicate classes by consistent weighted sampling over TF-IDF shingles.

Texts are sets of five-word shingles, weighted by how rare a shingle is in the
corpus. Improved consistent weighted sampling draws the same sample from two texts
with a probability equal to their weighted Jaccard similarity. Bands of samples
bring similar texts into common buckets, in an order that puts the most similar next
to each other. Two rounds compare neighbours, and the exact weighted similarity
decides. Links make classes, which joins most of a group of near copies. Then every
two texts of a bucket that are still in different classes are compared.

Equal texts are one text throughout, so thousands of copies cost no more than one.
Large buckets are cut into parts, and every two parts meet in a task of their own, so
a bucket of any size spreads over the cluster. Tasks return only links that join
classes, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.shingles import WEIGHT_BITS, mixed, shingle_elements, weight_slots, word_numbers
from policylens.llm.storage import stored, table

SIMILARITY = 0.8
BANDS = 15
BAND_SAMPLES = 4
# Pairs at the threshold agree in 48 of 60 samples, give or take 3.
LEAST_AGREEING = 38
# Shingles in more than this share of texts weigh less, down to the least weight for
# those in every text. Within a large group of near copies, edits stay comparable.
COMMON_SHARE = 0.02
LEAST_WEIGHT = 0.75
FIRST_BANDS = 3
# Neighbours that each text is compared with in the first and in the second round.
NEIGHBOURS = (1, 2)
# Texts of a bucket that go together when all its members are compared.
PART = 512
_TABLE = 1 << 16


def _gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2, which the sampling draws from."""
    x = np.linspace(0, 30, 1 << 20)
    return np.interp((np.arange(_TABLE) + 0.5) / _TABLE, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_table()
_LOG_GAMMA = np.log(_GAMMA)
_SAMPLE_KEYS = mixed(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64))[:, None]


def weighted_samples(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One number per sample; equal for two texts as often as they are similar."""
    best = np.full(len(_SAMPLE_KEYS), np.inf)
    found = np.zeros(len(_SAMPLE_KEYS), np.uint64)
    rows = np.arange(len(_SAMPLE_KEYS))
    for at in range(0, len(elements), 4096):
        part, log_weight = elements[at : at + 4096], np.log(weights[at : at + 4096])
        draw = mixed(part[None, :] ^ _SAMPLE_KEYS)
        rate = _GAMMA[draw & np.uint64(0xFFFF)]
        shift = (draw >> np.uint64(32)).astype(float) / 2**32
        step = np.floor(log_weight / rate + shift)
        value = _LOG_GAMMA[draw >> np.uint64(16) & np.uint64(0xFFFF)] - rate * (step - shift) - rate
        chosen = value.argmin(axis=1)
        lower = value[rows, chosen] < best
        best[lower] = value[rows, chosen][lower]
        sample = part[chosen] + step[rows, chosen].astype(np.int64).astype(np.uint64)
        found[lower] = sample[lower]
    return mixed(found)


def shingle_weights(documents: DataFrame) -> np.ndarray:
    """Weights by hashed shingle, from the number of texts that hold each; a table of fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = np.zeros(1 << WEIGHT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                texts[np.unique(weight_slots(shingle_elements(word_numbers(text))))] += 1
        slots = np.flatnonzero(texts)
        yield pd.DataFrame({"slot": slots, "n": texts[slots]})

    total = documents.count()
    counts = documents.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    share = np.zeros(1 << WEIGHT_BITS)
    share[found["slot"]] = found["n"] / max(1, total)
    fall = np.log(np.maximum(share, COMMON_SHARE) / COMMON_SHARE) / -np.log(COMMON_SHARE)
    return 1 - (1 - LEAST_WEIGHT) * fall


def signatures(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``digest`` of the words, ``samples`` and ``marks``; texts without words are left out.

    The marks are one byte of each sample, enough to tell how many samples agree.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_numbers(text)
                if len(words):
                    elements = shingle_elements(words)
                    samples = weighted_samples(elements, weights[weight_slots(elements)])
                    digest = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
                    marks = samples.astype(np.uint8).tobytes()
                    rows.append((doc_id, digest, (samples >> np.uint64(32)).astype("<u4").tobytes(), marks))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "samples", "marks"])

    return documents.select("doc_id", "text").mapInPandas(sign, "doc_id long, digest binary, samples binary, marks binary")


def _vectors(texts: DataFrame) -> DataFrame:
    """``id`` and shingle ``elements`` of each text.

    32 bits of an element are kept: two texts of 10,000 shingles share one by chance
    in one case of forty.
    """

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            elements = [
                np.unique(shingle_elements(word_numbers(text)).astype(np.uint32)).tobytes() for text in batch["text"]
            ]
            yield pd.DataFrame({"id": batch["id"], "elements": elements})

    return texts.select("id", "text").mapInPandas(make, "id long, elements binary")


def similarity(left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of shingle elements."""
    common = weights[weight_slots(np.intersect1d(left, right, assume_unique=True))].sum()
    total = weights[weight_slots(left)].sum() + weights[weight_slots(right)].sum() - common
    return float(common / total) if total else 0.0


def _similar(pairs: DataFrame, vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Pairs (``id``, ``other``) whose exact similarity reaches the threshold."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [
                similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), weights) >= SIMILARITY
                for a, b in zip(batch["elements"], batch["other_elements"])
            ]
            yield batch.loc[np.array(kept, bool), ["id", "other"]]

    # Few pairs are left in later rounds; only the texts in them need to move.
    others = vectors.join(pairs.select(F.col("other").alias("id")).distinct(), "id", "left_semi")
    others = others.select(F.col("id").alias("other"), F.col("elements").alias("other_elements"))
    return pairs.join(vectors, "id").join(others, "other").mapInPandas(verify, "id long, other long")


def _bucket_entries(texts: DataFrame) -> DataFrame:
    """``id``, bucket ``key`` and ``marks`` of each text and band.

    The marks begin with the band's own, so texts next to each other in their order
    agree in more samples than others of the bucket.
    """
    width = 4 * BAND_SAMPLES
    bands = [
        F.struct(
            F.lit(band).alias("band"),
            F.xxhash64(F.lit(band), F.substring("samples", 1 + band * width, width)).alias("key"),
            F.concat(
                F.substring("marks", 1 + band * BAND_SAMPLES, BANDS * BAND_SAMPLES),
                F.substring("marks", 1, band * BAND_SAMPLES),
            ).alias("marks"),
        )
        for band in range(BANDS)
    ]
    return texts.select("id", F.inline(F.array(*bands)))


def _neighbours(members: DataFrame, farthest: int) -> DataFrame:
    """Promising pairs (``id``, ``other``) of different classes, at most so many places apart in a bucket.

    A pair is promising if it agrees in as many samples as similar texts do. Range
    partitions split a bucket of any size. Pairs across their borders are left for the
    comparison of whole buckets.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([before, batch], ignore_index=True)
            ids, keys, classes = (rows[name].to_numpy() for name in ("id", "key", "class"))
            marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1)
            for apart in range(1, farthest + 1):
                right = np.arange(max(len(before), apart), len(rows))
                right = right[keys[right] == keys[right - apart]]
                if not len(right):
                    break
                right = right[classes[right] != classes[right - apart]]
                agreeing = np.count_nonzero(marks[right] == marks[right - apart], axis=1)
                right = right[agreeing >= LEAST_AGREEING]
                one, other = ids[right], ids[right - apart]
                yield pd.DataFrame({"id": np.minimum(one, other), "other": np.maximum(one, other)})
            before = rows.tail(farthest)

    order = ["key", "marks", "id"]
    ordered = members.select(*order, "class").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInPandas(compare, "id long, other long").distinct()


def joining_links(texts: pd.DataFrame, weights: np.ndarray) -> pd.DataFrame:
    """Links (``id``, ``other``) that join classes, from all promising pairs of a bucket's ``texts``.

    One link joins two classes; texts that it brings together aren't compared again.
    A pair that shares several buckets is compared in the first of them only.
    """
    ids, classes, band = texts["id"].to_numpy(), texts["class"].to_numpy().copy(), texts["band"].iloc[0]
    samples = np.frombuffer(b"".join(texts["samples"]), "<u4").reshape(len(texts), -1)
    elements = [np.frombuffer(e, np.uint32) for e in texts["elements"]]
    names, sizes = np.unique(classes, return_counts=True)
    largest = classes == names[sizes.argmax()]
    numbers = None
    links = []
    # Two texts of different classes are never both in the largest.
    for i in np.flatnonzero(~largest):
        ahead = classes != classes[i]
        ahead[:i] &= largest[:i]
        others = np.flatnonzero(ahead)
        same = samples[others] == samples[i]
        near = np.count_nonzero(same, axis=1) >= LEAST_AGREEING
        first = same[near].reshape(-1, BANDS, BAND_SAMPLES).all(axis=2).argmax(axis=1)
        others = others[near][first == band]
        if not len(others):
            continue
        if numbers is None:
            shingles, places = np.unique(np.concatenate(elements), return_inverse=True)
            weight = weights[weight_slots(shingles)]
            numbers = np.split(places, np.cumsum([len(e) for e in elements])[:-1])
            totals = [weight[own].sum() for own in numbers]
            held = np.zeros(len(shingles))
        held[numbers[i]] = weight[numbers[i]]
        for j in others:
            if classes[j] != classes[i]:
                common = held[numbers[j]].sum()
                if common >= SIMILARITY * (totals[i] + totals[j] - common):
                    links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    classes[classes == classes[j]] = classes[i]
        held[numbers[i]] = 0
    return pd.DataFrame(links, columns=["id", "other"], dtype=np.int64)


def _between_classes(members: DataFrame, vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links that join classes, from every two members of different classes in every bucket.

    ``vectors`` has the ``samples`` of each text besides its ``elements``.
    """
    buckets = members.groupBy("key", "band").agg(
        F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.min("class").alias("least"), F.max("class").alias("most")
    )
    mixed_buckets = buckets.filter("least <> most").select("key", "band", "parts")
    parted = members.select("key", "band", "id", "class").join(mixed_buckets, ["key", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts").cast("int")
    )
    # Each part meets every other; a bucket of one part meets itself.
    met = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    meetings = parted.withColumn("met", F.explode(met)).select(
        "key", "band", F.least("part", "met").alias("one"), F.greatest("part", "met").alias("two"), "id", "class"
    )
    links = meetings.join(vectors, "id").groupBy("key", "band", "one", "two").applyInPandas(
        lambda texts: joining_links(texts, weights), "id long, other long"
    )
    return links.distinct()


def _link_counts(links: DataFrame) -> DataFrame:
    ends = links.select("id").union(links.select("other"))
    return ends.groupBy("id").agg(F.count("*").alias("n_links"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` (smallest id) of everything that the links (``id``, ``other``) join.

    Every round, each class takes the smallest class among its members' neighbours,
    then the class of that class.
    """
    both = stored(links.union(links.select("other", "id")).distinct(), "links")
    classes = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("class")), "classes")
    while True:
        near = both.join(classes.select(F.col("id").alias("other"), "class"), "other").groupBy("id").agg(
            F.min("class").alias("near")
        )
        lowest = classes.join(near, "id").groupBy("class").agg(F.least("class", F.min("near")).alias("lower"))
        lower = classes.join(lowest, "class")
        above = classes.select(F.col("id").alias("lower"), F.col("class").alias("above"))
        moved = stored(
            lower.join(above, "lower").select("id", F.col("class").alias("old"), F.least("lower", "above").alias("class")),
            "classes",
        )
        if moved.filter("old <> class").isEmpty():
            return classes
        classes = moved.select("id", "class")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    The class is named by its smallest doc_id; ``n_links`` counts the different texts
    that the document's text was linked with. Null texts and texts without words are
    in a class of their own each, and so is any text without a near duplicate. Every
    row of ``documents`` gets one row; rows that share a doc_id get the same one.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())
    weights = shingle_weights(texts)
    signed = stored(signatures(texts, weights), "signatures")
    distinct = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "samples", "marks")).alias("first"))
    firsts = stored(distinct.select("digest", "first.*"), "distinct-texts").withColumnRenamed("doc_id", "id")

    entries = _bucket_entries(firsts)
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    entries = stored(entries.join(shared, "key"), "buckets")
    needed = entries.select("id").distinct()
    vectors = stored(_vectors(texts.withColumnRenamed("doc_id", "id").join(needed, "id")), "shingles")

    classes = stored(needed.select("id", F.col("id").alias("class")), "classes")
    links = tried = None
    for turn in range(len(NEIGHBOURS) + 1):
        members = (entries if turn else entries.filter(F.col("band") < FIRST_BANDS)).join(classes, "id")
        if turn < len(NEIGHBOURS):
            pairs = _neighbours(members, NEIGHBOURS[turn])
            pairs = stored(pairs if tried is None else pairs.join(tried, ["id", "other"], "left_anti"), "pairs")
            tried = pairs if tried is None else tried.union(pairs)
            found = stored(_similar(pairs, vectors, weights), "links")
        else:
            found = stored(_between_classes(members, vectors.join(firsts.select("id", "samples"), "id"), weights), "links")
        links = found if links is None else links.union(found)
        of_other = classes.select(F.col("id").alias("other"), F.col("class").alias("other_class"))
        between = found.join(classes, "id").join(of_other, "other").select(F.col("class").alias("id"), F.col("other_class").alias("other"))
        joined = components(between).select(F.col("id").alias("class"), F.col("class").alias("joined"))
        classes = stored(
            classes.join(joined, "class", "left").select("id", F.coalesce("joined", "class").alias("class")), "classes"
        )

    of_text = firsts.select("digest", "id").join(classes, "id", "left")
    of_text = of_text.join(_link_counts(links), "id", "left")
    of_text = of_text.select("digest", F.coalesce("class", "id").alias("class_id"), "n_links")
    found = signed.select("doc_id", "digest").join(of_text, "digest")
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each class stays, repeated rows once."""
    first = near_duplicate_classes(documents).filter("class_id = doc_id").select("doc_id")
    kept = documents.join(first, "doc_id", "left_semi").select(*documents.columns)
    return kept.dropDuplicates(["doc_id", "text"])

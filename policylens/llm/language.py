"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document's own
most frequent n-grams are ranked the same way, and each counts by how far its rank
is out of place in the profile. The language with the smallest sum is the answer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.llm.storage import table

PROFILE_GRAMS = 400
LONGEST_GRAM = 3
# Profiles are fitted on about this many labelled texts per language, chosen by hash.
TEXTS_PER_LANGUAGE = 2000
HELD_OUT_PART = 5
UNKNOWN = "und"
# A text that shares almost nothing with any profile is in none of the languages.
LEAST_SCORE = 0.05


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of 1 to 3 letters, as numbers in order, and their counts.

    Anything between words counts as one space. An n-gram's number holds 21 bits
    for each character; a text without letters has none.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _letters()[points]
    points = np.concatenate(([32], np.where(letter, points, 32), [32]))
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]
    if len(points) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, longer = [points[points != 32]], points
    for size in range(2, LONGEST_GRAM + 1):
        longer = longer[:-1] << 21 | points[size - 1 :]
        grams.append(longer)
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams in rank order; ties in order of their numbers."""
    return grams[np.argsort(-counts, kind="stable")[:most]]


class Profiles:
    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self._sorted = []
        for language in self.languages:
            grams = np.array(ranked[language], np.int64)
            order = np.argsort(grams)
            self._sorted.append((grams[order], order))

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); 1 means that all n-grams are in place, 0 that none is known."""
        own = most_frequent(*gram_counts(text or ""))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        ranks = np.arange(len(own))
        distances = []
        for grams, order in self._sorted:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.minimum(np.abs(order[at] - ranks), PROFILE_GRAMS), PROFILE_GRAMS)
            distances.append(int(apart.sum()))
        best = int(np.argmin(distances))
        return self.languages[best], 1 - distances[best] / (PROFILE_GRAMS * len(own))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of the fitting, to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_PART == 0


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles from ``doc_id``, ``text`` and non-null ``lang``.

    Each language is fitted on about ``texts_per_language`` texts; rarer languages
    on all of theirs.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles({})
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for language, size in sizes.items():
        chosen = chosen | (F.col("lang") == language) & (part < texts_per_language / size)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                found = [gram_counts(text) for text in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                total = np.bincount(at, np.concatenate([c for _, c in found]), len(grams))
                yield pd.DataFrame({"lang": language, "gram": grams, "n": total.astype(np.int64)})

    counts = (
        labelled.filter(chosen & F.col("text").isNotNull())
        .select("lang", "text")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE_GRAMS)
    ranked: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked)


def identify(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text.

    A null text or one without a letter is ``und``; ties go to the first language
    in alphabetical order.
    """
    ship_package(documents.sparkSession)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [profiles.predict(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )

    return documents.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def _training_rows(documents: DataFrame) -> DataFrame:
    return documents.filter(~held_out() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, fitted on those that aren't held out."""
    documents = table(spark, folder, "documents")
    return identify(documents, fit(_training_rows(documents))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents in a known language; texts without letters or far from every profile go."""
    profiles = fit(_training_rows(documents))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [profiles.predict(text) for text in batch["text"]]
            yield batch[np.array([lang != UNKNOWN and score >= LEAST_SCORE for lang, score in found], bool)]

    return documents.mapInPandas(keep, documents.schema)

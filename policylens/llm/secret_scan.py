"""Secret scan over an incremental ledger of blobs.

A blob is one distinct text, named by its SHA-256. The ledger records which
rule versions have seen which blob and what they found, so a run scans only
blobs and rule versions that are new, whatever the number of paths and versions
that hold the same text. Findings are joined back to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import work_folder
from policylens.llm.storage import table


@dataclass(frozen=True)
class Rule:
    """A secret's pattern. ``secret_group`` of a match needs ``least`` characters.

    ``hint`` is a cheaper pattern that every text with a valid match contains.
    """

    kind: str
    version: int
    pattern: str
    secret_group: int
    least: int
    hint: str

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", 1, _NAME + "([A-Za-z0-9+/_.=-]+)", 1, 6, _NAME + "[A-Za-z0-9+/_.=-]{6}"),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]{16}"),
    Rule("hex", 1, "[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
)
FINDINGS = "array<struct<start:int,kind_order:int,end:int,kind:string,rule:string>>"


def matches(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule in a text, with code-point positions, end exclusive.

    Splitting at the pattern gives the gaps between the matches; gaps and matches
    in turn give the positions.
    """
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.secret_group))
    pairs = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), secret.alias("secret"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["whole"]), F.lit(0))
        finding = F.struct(
            begin.alias("start"),
            F.lit(order).alias("kind_order"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.name).alias("rule"),
        )
        kept = F.coalesce(F.length(pair["secret"]), F.lit(0)) >= rule.least
        found = F.when(kept, F.concat(state["found"], F.array(finding))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(FINDINGS).alias("found"))

    found = F.aggregate(pairs, start, step, lambda state: state["found"])
    return F.when(text.rlike(rule.hint), found).otherwise(F.array().cast(FINDINGS))


def scan(
    versions: DataFrame, content: str, ledger: str, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``versions`` without its content, plus ``blob`` and ``findings``.

    ``versions`` has a row for each path and historical version. ``ledger`` is a
    folder; blobs and rule versions that it doesn't know are scanned and added to
    it. A null content is the empty text. Findings are ordered by start, then by
    the rules' order; only those of the given rule versions are returned. Repeated
    rows stay; columns already named ``blob`` or ``findings`` are replaced.
    """
    spark = versions.sparkSession
    names = [rule.name for rule in rules]
    text = F.coalesce(F.col(content), F.lit(""))
    others = [c for c in versions.columns if c not in (content, "blob", "findings")]
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("_text")).groupBy("blob").agg(
        F.first("_text").alias("_text")
    )
    known = _read_ledger(spark, ledger)
    if known is None:
        pending = blobs.withColumn("_seen", F.array().cast("array<string>"))
    else:
        seen = known.groupBy("blob").agg(
            F.array_distinct(F.flatten(F.collect_set("rules"))).alias("_seen")
        )
        pending = blobs.join(seen, "blob", "left").withColumn(
            "_seen", F.coalesce("_seen", F.array().cast("array<string>"))
        )
    fresh = F.array_except(F.array(*map(F.lit, names)), F.col("_seen"))
    found = [
        F.when(F.array_contains(F.col("_seen"), rule.name), F.array().cast(FINDINGS)).otherwise(
            matches(F.col("_text"), rule, order)
        )
        for order, rule in enumerate(rules)
    ]
    pending.filter(F.size(fresh) > 0).select(
        "blob", fresh.alias("rules"), F.concat(*found).alias("findings")
    ).write.mode("append").parquet(ledger)

    findings = (
        spark.read.parquet(ledger)
        .filter(F.size("findings") > 0)
        .select("blob", F.filter("findings", lambda x: x["rule"].isin(names)).alias("findings"))
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))
    )
    paths = versions.select(*others, F.sha2(text, 256).alias("blob"))
    return paths.join(findings, "blob", "left").select(
        *others, "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")
    )


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(ledger)


def spans(findings: Column) -> Column:
    """Findings as ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span replaced by ``mark``; overlapping spans get one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, finding: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, finding["start"] - state["at"])
        out = F.when(finding["start"] < state["at"], state["out"]).otherwise(
            F.concat(state["out"], gap, F.lit(mark))
        )
        return F.struct(F.greatest(state["at"], finding["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(
        findings, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(findings) > 0, done).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans and a checksum of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = scan(documents, "text", work_folder(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(spans(F.col("findings")), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
    )


def redact_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with secrets replaced by a mark; all rows stay, null texts and repeated rows too.

    Findings belong to a text and not to an id, so rows that share an id keep their own.
    """
    found = scan(documents.select("text"), "text", work_folder(spark, "secret-ledger"))
    hits = found.filter(F.size("findings") > 0).dropDuplicates(["blob"])
    text = documents["text"]
    clean = F.when(hits["blob"].isNull(), text).otherwise(redact(text, hits["findings"]))
    length = F.when(hits["blob"].isNull(), documents["n_chars"]).otherwise(F.length(clean)).cast("long")
    changed = {"text": clean, "n_chars": length}
    return documents.join(hits, F.sha2(text, 256) == hits["blob"], "left").select(
        *[changed.get(c, documents[c]).alias(c) for c in documents.columns]
    )

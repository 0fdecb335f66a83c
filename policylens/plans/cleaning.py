"""A cleaned, typed copy of the policy records, and the web sources that their notes cite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import work_folder
from policylens.functions.fields import null_as_empty, valid_date
from policylens.plans.restrictions import known_level
from policylens.schema import MEASURES, POLICY_COLUMNS
from policylens.sources.tables import policy_rows
from policylens.storage import stored

ROW_COLUMNS = (*POLICY_COLUMNS, "source_file", "exported_at")
_NUMBERS = {name for m in MEASURES for name in (m, f"{m}_flag")}
_EDGES = " \t\r\n"


def trimmed(column: str) -> Column:
    """Text without spaces, tabs and line breaks at both ends; null is ''."""
    return F.btrim(null_as_empty(column), F.lit(_EDGES))


def record_date() -> Column:
    """Real date of a ``date_stamp`` written yyyyMMdd or yyyy-MM-dd, else null."""
    return valid_date(F.regexp_replace("date_stamp", r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1$2$3"))


def quarantine_reason() -> Column:
    """Why a record can't be used: 'country' when that is empty, else 'date' when it has none; null if it can."""
    return F.when(trimmed("country") == "", F.lit("country")).when(record_date().isNull(), F.lit("date"))


def country_spellings(rows: DataFrame) -> DataFrame:
    """The most frequent spelling of each country (``folded`` is its lower case), the smallest one on ties."""
    counts = rows.groupBy(trimmed("country").alias("spelling")).count()
    rank = F.struct(-F.col("count"), F.col("spelling"))
    return counts.groupBy(F.lower("spelling").alias("folded")).agg(F.min_by("spelling", rank).alias("spelling"))


def clean_records(rows: DataFrame) -> DataFrame:
    """Typed records of distinct policy rows; those with a quarantine reason are left out.

    Their spellings of a country still count.
    """
    usable = rows.where(quarantine_reason().isNull()).withColumn("folded", F.lower(trimmed("country")))
    cleaned = {"country": F.col("spelling"), "state": trimmed("state"), "date_stamp": record_date()}
    cleaned |= {name: known_level(name) for name in _NUMBERS}
    return usable.join(country_spellings(rows), "folded").select(
        *[cleaned.get(c, F.col(c)).alias("date" if c == "date_stamp" else c) for c in ROW_COLUMNS]
    )


def clean_policy_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the cleaned records and, apart from them, the rows that can't be used.

    Writes ``<output>/clean`` and ``<output>/quarantined`` (rows unchanged, with their
    ``reason``); returns the clean table. Repeated rows count once, revisions all stay.
    """
    base = output or work_folder(spark, "clean-policy")
    rows = stored(policy_rows(spark, data_dir).select(*ROW_COLUMNS).distinct(), "distinct-policy-rows")
    rows.withColumn("reason", quarantine_reason()).where("reason is not null").write.parquet(f"{base}/quarantined")
    clean = clean_records(rows)
    clean.write.parquet(f"{base}/clean")
    return spark.read.schema(clean.schema).parquet(f"{base}/clean")


CLEAN_POLICY_TABLE_SQL = r"""
WITH r AS (
  SELECT *, trim(coalesce(country, ''), {edges}) AS spelling,
         CASE WHEN regexp_full_match(date_stamp, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(replace(date_stamp, '-', ''), '%Y%m%d') AS DATE) END AS date
  FROM (SELECT DISTINCT * FROM policy_rows)
), spellings AS (
  SELECT lower(spelling) AS folded, spelling FROM r GROUP BY lower(spelling), spelling
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT s.spelling AS country, country_code, trim(coalesce(state, ''), {edges}) AS state, state_code, date,
       {measures}, source_file, exported_at
FROM r JOIN spellings s ON lower(r.spelling) = s.folded WHERE r.spelling <> '' AND date IS NOT NULL
""".format(
    edges="' ' || chr(9) || chr(10) || chr(13)",
    measures=", ".join(
        rf"CASE WHEN regexp_full_match({c}, '[0-4](\.0+)?') THEN CAST({c}[1] AS INTEGER) END AS {c}" if c in _NUMBERS else c
        for c in POLICY_COLUMNS[5:]
    ),
)

# Characters that end a link, and those that are cut off its end.
_BREAKS = r'\s\x{0b}\x{85}\p{Z}"<>'
_CUT = r".,;:!?)\]'"
LINK = rf"(?i)https?://[^{_BREAKS}]*[^{_BREAKS}{_CUT}]"


def note_source_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web links in the notes, with how many records and jurisdictions cite them, for which measures and when.

    Citations shrink to one row per record, then per jurisdiction, then per link, so a
    link that most notes share is never gathered in one task.
    """
    names = sorted(MEASURES)
    found = [
        F.struct(F.lit(1 << i).alias("measures"), F.regexp_extract_all(f"{m}_notes", F.lit(LINK), F.lit(0)).alias("links"))
        for i, m in enumerate(names)
    ]
    place = [null_as_empty(c).alias(c) for c in ("country", "state")]
    cited = policy_rows(spark, data_dir).select(*place, null_as_empty("date_stamp").alias("date_stamp"), F.inline(F.array(*found)))
    links = cited.withColumn("link", F.explode("links"))
    records = links.groupBy("link", "country", "state", "date_stamp").agg(F.bit_or("measures").alias("measures"))
    day = valid_date("date_stamp")
    places = records.groupBy("link", "country", "state").agg(
        F.count("*").alias("records"), F.bit_or("measures").alias("measures"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    totals = places.groupBy("link").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("jurisdictions"),
        F.bit_or("measures").alias("measures"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    cites = [F.when(F.col("measures").bitwiseAND(1 << i) != 0, F.lit(m)) for i, m in enumerate(names)]
    return totals.withColumn("measures", F.array_compact(F.array(*cites))).select(
        "link", "records", "jurisdictions", "measures", "first_date", "last_date"
    )


NOTE_SOURCE_LINKS_SQL = """
WITH notes AS ({notes}), links AS (
  SELECT c, s, d, measure, unnest(regexp_extract_all(note, '{link}')) AS link FROM notes
)
SELECT link, count(DISTINCT (c, s, d)) AS records, count(DISTINCT (c, s)) AS jurisdictions,
       list_sort(list(DISTINCT measure)) AS measures,
       min(CASE WHEN regexp_full_match(d, '[0-9]{{8}}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(d, '[0-9]{{8}}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END) AS last_date
FROM links GROUP BY link
""".format(
    notes=" UNION ALL ".join(
        "SELECT coalesce(country, '') AS c, coalesce(state, '') AS s, coalesce(date_stamp, '') AS d, "
        f"'{m}' AS measure, {m}_notes AS note FROM policy_rows"
        for m in MEASURES
    ),
    link=LINK.replace("'", "''"),
)

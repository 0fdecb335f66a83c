"""Queries over exports already read as named CSV columns (``policy_rows``).

Empty CSV fields are null there; filters run on the raw columns first so the
Parquet scan receives them, and nulls become '' afterwards. Revisions of a
jurisdiction-day are resolved by ``latest_revisions``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import ship_package, work_folder
from policylens.functions.fields import null_as_empty, utc_date, valid_date
from policylens.operators.ranking import count_by_state, top_k_per_group, top_states
from policylens.operators.revisions import current_dated_rows, upsert_current
from policylens.schema import (
    CANONICAL_LEVELS,
    COHORT_LEVELS,
    DEFAULT_COUNTRY,
    MEASURE_COLUMNS,
    MEASURES,
)
from policylens.sources.tables import policy_rows


def top10_control_states_rows(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, k: int = 10
) -> DataFrame:
    """Flagship over CSV records: the ``k`` states with most control rows (null state as '')."""
    level = COHORT_LEVELS["control"]
    rows = policy_rows(spark, data_dir).where(
        (F.col("country") == country)
        & (F.col("school_closing") == level)
        & (F.col("workplace_closing") == level)
    )
    return top_states(count_by_state(rows.select(null_as_empty("state").alias("state"))), k)


TOP_CONTROL_STATES_ROWS_SQL = """
SELECT coalesce(state, '') AS state, count(*) AS entries FROM policy_rows
WHERE country = 'United States' AND school_closing = '0.00' AND workplace_closing = '0.00'
GROUP BY 1 ORDER BY entries DESC, state LIMIT 10
"""


def latest_policy_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all exports into a current table: one row per (country, state, date_stamp).

    The latest revision wins. The merge is stored at ``table`` (a new folder
    by default) and returned as stored; merging the same input again leaves
    the table unchanged.
    """
    path = table or work_folder(spark, "current-policy")
    return upsert_current(spark, path, policy_rows(spark, data_dir))


# DuckDB: the winning revision of each key, null lowest in every tie-break column.
LATEST_POLICY_UPSERT_SQL = """
SELECT coalesce(country, '') AS country, country_code, coalesce(state, '') AS state, state_code,
       coalesce(date_stamp, '') AS date_stamp, {measures}, source_file, exported_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY coalesce(country, ''), coalesce(state, ''), coalesce(date_stamp, '')
    ORDER BY exported_at DESC, source_file DESC, {order}) AS rn
  FROM policy_rows
) WHERE rn = 1
""".format(
    measures=", ".join(MEASURE_COLUMNS),
    order=", ".join(
        f"{c} IS NOT NULL DESC, {c} DESC" for c in MEASURE_COLUMNS + ("country_code", "state_code")
    ),
)


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jurisdiction-days whose rows disagree on the (school, workplace) closing pair."""
    rows = policy_rows(spark, data_dir).select(
        *[null_as_empty(c).alias(c) for c in ("country", "state", "date_stamp")],
        "exported_at",
        F.struct(null_as_empty("school_closing"), null_as_empty("workplace_closing")).alias("pair"),
    )
    return (
        rows.groupBy("country", "state", "date_stamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("exported_at").alias("exports"),
            F.count_distinct("pair").alias("distinct_pairs"),
        )
        .where(F.col("distinct_pairs") >= 2)
    )


CONFLICTING_RECORDS_SQL = """
SELECT coalesce(country, '') AS country, coalesce(state, '') AS state,
       coalesce(date_stamp, '') AS date_stamp, count(*) AS rows,
       count(DISTINCT exported_at) AS exports,
       count(DISTINCT (coalesce(school_closing, ''), coalesce(workplace_closing, ''))) AS distinct_pairs
FROM policy_rows GROUP BY 1, 2, 3
HAVING count(DISTINCT (coalesce(school_closing, ''), coalesce(workplace_closing, ''))) >= 2
"""

# DuckDB: the current row of each key (latest export, then file, then measure
# columns with null lowest, spelled as (is not null, value) pairs).
_CURRENT_SQL = """
WITH k AS (
  SELECT *, coalesce(country, '') AS kc, coalesce(state, '') AS ks, coalesce(date_stamp, '') AS kd
  FROM policy_rows
), cur AS (
  SELECT kc AS country, ks AS state, kd AS date_stamp,
         arg_max(coalesce(school_closing, ''),
                 (exported_at, source_file, {measures})) AS school
  FROM k GROUP BY 1, 2, 3
), dated AS (
  SELECT *, CAST(try_strptime(date_stamp, '%Y%m%d') AS DATE) AS d FROM cur
  WHERE regexp_full_match(date_stamp, '[0-9]{{8}}') AND try_strptime(date_stamp, '%Y%m%d') IS NOT NULL
)
""".format(
    measures=", ".join(
        f"{m}{suffix} IS NOT NULL, coalesce({m}{suffix}, '')"
        for m in MEASURES
        for suffix in ("", "_flag", "_notes")
    )
)


def school_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose school level differs from the jurisdiction's previous dated row."""
    cur = current_dated_rows(policy_rows(spark, data_dir)).select(
        "country", "state", "date_stamp", "day", null_as_empty("school_closing").alias("level")
    )
    w = Window.partitionBy("country", "state").orderBy("day")
    return (
        cur.withColumn("previous_level", F.lag("level").over(w))
        .where(F.col("previous_level").isNotNull() & (F.col("previous_level") != F.col("level")))
        .select("country", "state", "date_stamp", "previous_level", "level")
    )


SCHOOL_LEVEL_CHANGES_SQL = _CURRENT_SQL + """
SELECT country, state, date_stamp, previous_level, level FROM (
  SELECT country, state, date_stamp, school AS level,
         lag(school) OVER (PARTITION BY country, state ORDER BY d) AS previous_level
  FROM dated
) WHERE previous_level IS NOT NULL AND previous_level <> level
"""


def school_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of day-to-day school level transitions (from_level, to_level, transitions).

    A transition is two current rows of one jurisdiction on consecutive
    calendar days, both with a canonical level. After revisions are resolved
    a jurisdiction has at most one row per day, so its window holds at most
    one row per calendar day however many exports repeat it.
    """
    cur = current_dated_rows(policy_rows(spark, data_dir)).where(
        F.col("school_closing").isin(*CANONICAL_LEVELS)
    )
    by_day = Window.partitionBy("country", "state").orderBy("day")
    pairs = cur.select(
        F.col("school_closing").alias("from_level"),
        F.lead("school_closing").over(by_day).alias("to_level"),
        F.date_diff(F.lead("day").over(by_day), F.col("day")).alias("gap"),
    ).where(F.col("gap") == 1)
    return pairs.groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("transitions"))


def level_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts and rates out of each school level."""
    counts = school_transitions(spark, data_dir)
    out_of = F.sum("transitions").over(Window.partitionBy("from_level"))
    return counts.withColumn("rate", (F.col("transitions") / out_of).cast("double"))


_TRANSITIONS_SQL = _CURRENT_SQL + """
, canon AS (SELECT * FROM dated WHERE school IN ('0.00', '1.00', '2.00', '3.00', '4.00'))
, t AS (
  SELECT a.school AS from_level, b.school AS to_level, count(*) AS transitions
  FROM canon a JOIN canon b
    ON a.country = b.country AND a.state = b.state AND b.d = a.d + 1
  GROUP BY 1, 2
)
"""

LEVEL_TRANSITION_RATES_SQL = _TRANSITIONS_SQL + """
SELECT from_level, to_level, transitions,
       CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY from_level) AS rate
FROM t
"""


def cesaro_limit_shares(levels: list[str], matrix: np.ndarray) -> np.ndarray:
    """Limit of the running average of uniform shares under a stochastic matrix.

    The lazy chain (P + I) / 2 has the same fixed points as P and no period,
    so its powers converge to the Cesaro limit of P; 64 squarings reach it.
    """
    n = len(levels)
    lazy = (matrix + np.eye(n)) / 2.0
    for _ in range(64):
        lazy = lazy @ lazy
        lazy /= lazy.sum(axis=1, keepdims=True)  # else rounding errors grow with each squaring
    shares = np.full(n, 1.0 / n) @ lazy
    return shares / shares.sum()


def _stationary(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if pdf.empty:
        yield pd.DataFrame({"level": pd.Series([], dtype=str), "share": pd.Series([], dtype=float)})
        return
    levels = sorted(set(pdf["from_level"]) | set(pdf["to_level"]))
    index = {lvl: i for i, lvl in enumerate(levels)}
    matrix = np.zeros((len(levels), len(levels)))
    for row in pdf.itertuples(index=False):
        matrix[index[row.from_level], index[row.to_level]] += row.transitions
    for i in range(len(levels)):
        total = matrix[i].sum()
        if total == 0:
            matrix[i, i] = 1.0
        else:
            matrix[i] /= total
    shares = cesaro_limit_shares(levels, matrix)
    yield pd.DataFrame({"level": levels, "share": shares.astype(float)})


def stationary_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of days at each school level implied by the transition rates.

    The transition counts are at most 5 x 5 rows (the canonical levels), so
    the chain is solved in one small task.
    """
    ship_package(spark)
    counts = school_transitions(spark, data_dir).coalesce(1)
    return counts.mapInPandas(_stationary, "level string, share double")


def level_spell_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long jurisdictions stay at one level: spells per measure, level and length.

    From the current row of each jurisdiction-day (real dates, canonical
    levels), a spell is a maximal run of consecutive calendar days at the
    same level of one measure. Rows: measure, level, spell_days, spells.
    Each window holds one jurisdiction's days at one level of one measure.
    """
    cur = current_dated_rows(policy_rows(spark, data_dir))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("level")) for m in MEASURES])
    levels = cur.select("country", "state", "day", F.inline(pairs)).where(F.col("level").isin(*CANONICAL_LEVELS))
    keys = ("country", "state", "measure", "level")
    order = Window.partitionBy(*keys).orderBy("day")
    tagged = levels.withColumn("_spell", F.date_sub(F.col("day"), F.row_number().over(order)))
    spells = tagged.groupBy(*keys, "_spell").agg(F.count(F.lit(1)).cast("int").alias("spell_days"))
    return spells.groupBy("measure", "level", "spell_days").agg(F.count(F.lit(1)).alias("spells"))


LEVEL_SPELL_LENGTHS_SQL = """
WITH ranked AS (
  SELECT *, coalesce(country, '') AS kc, coalesce(state, '') AS ks, coalesce(date_stamp, '') AS kd,
         row_number() OVER (
           PARTITION BY coalesce(country, ''), coalesce(state, ''), coalesce(date_stamp, '')
           ORDER BY exported_at DESC, source_file DESC, {order}) AS rn
  FROM policy_rows
), dated AS (
  SELECT kc AS country, ks AS state, CAST(try_strptime(kd, '%Y%m%d') AS DATE) AS d, *
  FROM ranked WHERE rn = 1 AND regexp_full_match(kd, '[0-9]{{8}}') AND try_strptime(kd, '%Y%m%d') IS NOT NULL
), levels AS (
{levels}
), runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY country, state, measure, level ORDER BY d) AS INTEGER) AS grp
  FROM levels WHERE level IN ('0.00', '1.00', '2.00', '3.00', '4.00')
), spells AS (
  SELECT measure, level, CAST(count(*) AS INTEGER) AS spell_days FROM runs GROUP BY country, state, measure, level, grp
)
SELECT measure, level, spell_days, count(*) AS spells FROM spells GROUP BY 1, 2, 3
""".format(
    order=", ".join(
        f"{c} IS NOT NULL DESC, {c} DESC" for c in MEASURE_COLUMNS + ("country_code", "state_code")
    ),
    levels="\nUNION ALL\n".join(
        f"  SELECT country, state, d, '{m}' AS measure, {m} AS level FROM dated" for m in MEASURES
    ),
)


def export_revision_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export day: jurisdiction-days exported, and those whose levels were revised.

    A jurisdiction-day (country, state, date_stamp; null read as '') is
    revised by an export when its (school, workplace) closing pair differs
    from the pair of the previous export holding that key (within one
    export the greatest pair counts). Rows are reduced to one per key and
    export before the per-key window, so a key exported many times costs its
    number of exports, not its rows. Columns: export_date (UTC), keys,
    revised_keys.
    """
    rows = policy_rows(spark, data_dir).select(
        *[null_as_empty(c).alias(c) for c in ("country", "state", "date_stamp")],
        "exported_at",
        F.struct(null_as_empty("school_closing").alias("s"), null_as_empty("workplace_closing").alias("w")).alias("pair"),
    )
    per_export = rows.groupBy("country", "state", "date_stamp", "exported_at").agg(F.max("pair").alias("pair"))
    by_key = Window.partitionBy("country", "state", "date_stamp").orderBy("exported_at")
    marked = per_export.withColumn("previous", F.lag("pair").over(by_key))
    revised = F.col("previous").isNotNull() & (F.col("previous") != F.col("pair"))
    return marked.groupBy(utc_date("exported_at").alias("export_date")).agg(
        F.count(F.lit(1)).alias("keys"), F.count(F.when(revised, 1)).alias("revised_keys")
    )


EXPORT_REVISION_CHURN_SQL = """
WITH r AS (
  SELECT coalesce(country, '') AS c, coalesce(state, '') AS s, coalesce(date_stamp, '') AS d, exported_at,
         max((coalesce(school_closing, ''), coalesce(workplace_closing, ''))) AS pair
  FROM policy_rows GROUP BY 1, 2, 3, 4
), m AS (
  SELECT *, lag(pair) OVER (PARTITION BY c, s, d ORDER BY exported_at) AS previous FROM r
)
SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_date, count(*) AS keys,
       count(*) FILTER (WHERE previous IS NOT NULL AND previous <> pair) AS revised_keys
FROM m GROUP BY 1
"""


# Levels counted as strict: closures required (3) or required with few exceptions (4).
STRICT_LEVELS = ("3.00", "4.00")


def strict_measure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per jurisdiction and measure: first and last day at a strict level, and how many days.

    From the current row of each jurisdiction-day with a real date, a day is
    strict for a measure when its level is '3.00' or '4.00'. Columns:
    country, state, measure, first_strict_date, last_strict_date, strict_days.
    """
    cur = current_dated_rows(policy_rows(spark, data_dir))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("level")) for m in MEASURES])
    strict = cur.select("country", "state", "day", F.inline(pairs)).where(F.col("level").isin(*STRICT_LEVELS))
    return strict.groupBy("country", "state", "measure").agg(
        F.min("day").alias("first_strict_date"),
        F.max("day").alias("last_strict_date"),
        F.count(F.lit(1)).alias("strict_days"),
    )


STRICT_MEASURE_PERIODS_SQL = """
WITH ranked AS (
  SELECT *, coalesce(country, '') AS kc, coalesce(state, '') AS ks, coalesce(date_stamp, '') AS kd,
         row_number() OVER (
           PARTITION BY coalesce(country, ''), coalesce(state, ''), coalesce(date_stamp, '')
           ORDER BY exported_at DESC, source_file DESC, {order}) AS rn
  FROM policy_rows
), dated AS (
  SELECT kc AS country, ks AS state, CAST(try_strptime(kd, '%Y%m%d') AS DATE) AS d, *
  FROM ranked WHERE rn = 1 AND regexp_full_match(kd, '[0-9]{{8}}') AND try_strptime(kd, '%Y%m%d') IS NOT NULL
), levels AS (
{levels}
)
SELECT country, state, measure, min(d) AS first_strict_date, max(d) AS last_strict_date, count(*) AS strict_days
FROM levels WHERE level IN ('3.00', '4.00') GROUP BY 1, 2, 3
""".format(
    order=", ".join(
        f"{c} IS NOT NULL DESC, {c} DESC" for c in MEASURE_COLUMNS + ("country_code", "state_code")
    ),
    levels="\nUNION ALL\n".join(
        f"  SELECT country, state, d, '{m}' AS measure, {m} AS level FROM dated" for m in MEASURES
    ),
)


def _note_terms(rows: DataFrame, *keep: str) -> DataFrame:
    """``measure`` and ``term`` of every lower-cased letter run in the notes, beside the columns in ``keep``."""
    notes = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_notes").alias("notes")) for m in MEASURES]
    )
    return (
        rows.select(*keep, F.inline(notes))
        .where(F.col("notes").isNotNull())
        .select(*keep, "measure", F.explode(F.regexp_extract_all(F.lower("notes"), F.lit(r"\p{L}+"), 0)).alias("term"))
    )


def notes_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased letter runs in each measure's notes."""
    terms = _note_terms(policy_rows(spark, data_dir))
    counts = terms.groupBy("measure", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_k_per_group(counts, ("measure",), [F.col("occurrences").desc(), F.col("term").asc()], k)
    return top.select("measure", "position", "term", "occurrences")


NOTES_TOP_TERMS_SQL = """
WITH n AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{m}' AS measure, {m}_notes AS notes FROM policy_rows WHERE {m}_notes IS NOT NULL"
    for m in MEASURES
) + r"""
), t AS (SELECT measure, unnest(regexp_extract_all(lower(notes), '\p{L}+')) AS term FROM n)
, c AS (SELECT measure, term, count(*) AS occurrences FROM t GROUP BY 1, 2)
SELECT measure, CAST(position AS INTEGER) AS position, term, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY occurrences DESC, term) AS position FROM c
) WHERE position <= 20
"""


def notes_term_trends(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent note terms of each month and measure, over rows with a real date."""
    rows = policy_rows(spark, data_dir).where(valid_date("date_stamp").isNotNull())
    terms = _note_terms(rows.withColumn("month", F.substring("date_stamp", 1, 6)), "month")
    counts = terms.groupBy("month", "measure", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_k_per_group(counts, ("month", "measure"), [F.col("occurrences").desc(), F.col("term").asc()], k)
    return top.select("month", "measure", "position", "term", "occurrences")


NOTES_TERM_TRENDS_SQL = """
WITH n AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT date_stamp, '{m}' AS measure, {m}_notes AS notes FROM policy_rows WHERE {m}_notes IS NOT NULL"
    for m in MEASURES
) + r"""
), t AS (
  SELECT date_stamp[1:6] AS month, measure, unnest(regexp_extract_all(lower(notes), '\p{L}+')) AS term FROM n
  WHERE regexp_full_match(date_stamp, '[0-9]{8}') AND try_strptime(date_stamp, '%Y%m%d') IS NOT NULL
), c AS (SELECT month, measure, term, count(*) AS occurrences FROM t GROUP BY 1, 2, 3)
SELECT month, measure, CAST(position AS INTEGER) AS position, term, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY month, measure ORDER BY occurrences DESC, term) AS position FROM c
) WHERE position <= 20
"""

"""How restrictions came, lasted and went: survival, order of steps, and phases of steady strictness."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.config import ship_package
from policylens.operators.revisions import current_dated_rows
from policylens.plans.history import LATEST_FIRST_SQL
from policylens.schema import MEASURES
from policylens.sources.tables import policy_rows
from policylens.storage import stored

JURISDICTION = ("country", "state")
HIGHEST_LEVEL = 4
# A cut between two phases has to save this many times the variance, times ln(days).
PENALTY = 3.0
# Costs closer than this are equal.
TOLERANCE = 1e-9


def known_level(measure: str) -> Column:
    """Level as a number when its text is a digit from 0 to 4, alone or followed by '.' and zeros; else null."""
    return F.when(F.col(measure).rlike(r"\A[0-4](\.0+)?\z"), F.substring(measure, 1, 1).cast("int"))


def current_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jurisdiction, day and the seven known levels of each current record."""
    rows = current_dated_rows(policy_rows(spark, data_dir))
    return rows.select(*JURISDICTION, "day", *[known_level(m).alias(m) for m in MEASURES])


# DuckDB: current_levels as c (country), s (state), day and the measures.
_LEVELS_SQL = """
WITH ranked AS (
  SELECT *, coalesce(country, '') AS c, coalesce(state, '') AS s FROM policy_rows
  WHERE regexp_full_match(date_stamp, '[0-9]{{8}}') AND try_strptime(date_stamp, '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(country, ''), coalesce(state, ''), date_stamp
                             ORDER BY exported_at DESC, source_file DESC, {order}) = 1
), cur AS (
  SELECT c, s, CAST(try_strptime(date_stamp, '%Y%m%d') AS DATE) AS day, {levels} FROM ranked
), long AS (UNPIVOT cur ON {measures} INTO NAME measure VALUE level)
""".format(
    order=LATEST_FIRST_SQL,
    levels=", ".join(
        rf"CASE WHEN regexp_full_match({m}, '[0-4](\.0+)?') THEN CAST({m}[1] AS INTEGER) END AS {m}" for m in MEASURES
    ),
    measures=", ".join(MEASURES),
)


def restriction_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of restrictions still in force so many days after they began, per measure.

    A restriction begins when a measure leaves level 0 and ends when it is back there.
    One that had not ended by the jurisdiction's last record counts as at risk up to
    then (the product-limit estimate). Days without a known level are passed over.
    """
    by_day = Window.partitionBy(*JURISDICTION).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    changes = [
        F.struct(
            F.lit(m).alias("measure"),
            (F.col(m) > 0).alias("strict"),
            F.last(F.col(m) > 0, ignorenulls=True).over(earlier).alias("before"),
            F.max(F.when(F.col(m).isNotNull(), F.col("day"))).over(whole).alias("last_day"),
        )
        for m in MEASURES
    ]
    levels = current_levels(spark, data_dir).select(*JURISDICTION, "day", F.array(*changes).alias("changes"))
    changed = levels.select(*JURISDICTION, "day", F.inline("changes")).where(F.col("strict") != F.col("before"))
    end = F.lead("day").over(Window.partitionBy(*JURISDICTION, "measure").orderBy("day"))
    spells = changed.withColumn("end", end).where("strict")
    lengths = spells.select(
        "measure", F.datediff(F.coalesce("end", "last_day"), "day").alias("days"), F.col("end").isNotNull().alias("closed")
    )
    counts = lengths.groupBy("measure", "days").agg(F.count("*").alias("spells"), F.count_if("closed").alias("ended"))
    # One row per measure and length from here on.
    as_long = Window.partitionBy("measure").orderBy(F.desc("days"))
    ended = counts.withColumn("at_risk", F.sum("spells").over(as_long)).where("ended > 0")
    shorter = Window.partitionBy("measure").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter)
    return ended.select("measure", "days", "at_risk", "ended", survival.alias("survival"))


RESTRICTION_SURVIVAL_SQL = _LEVELS_SQL + """
, used AS (
  SELECT *, lag(level) OVER w AS before, max(day) OVER (PARTITION BY c, s, measure) AS last_day FROM long
  WINDOW w AS (PARTITION BY c, s, measure ORDER BY day)
), spells AS (
  SELECT measure, day,
         (SELECT min(e.day) FROM long e WHERE (e.c, e.s, e.measure) = (u.c, u.s, u.measure) AND e.day > u.day AND e.level = 0) AS over,
         last_day
  FROM used u WHERE level > 0 AND before = 0
), lengths AS (
  SELECT measure, CAST(coalesce(over, last_day) - day AS INTEGER) AS days, over IS NOT NULL AS ended FROM spells
), rows AS (
  SELECT measure, days, count(*) AS ended,
         (SELECT count(*) FROM lengths o WHERE o.measure = l.measure AND o.days >= l.days) AS at_risk
  FROM lengths l WHERE ended GROUP BY measure, days
)
SELECT measure, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY measure ORDER BY days) AS survival
FROM rows
"""


def first_steps(levels: DataFrame) -> DataFrame:
    """``steps`` of each jurisdiction: an array of (step, day), the first day at each level or higher."""
    firsts = [
        F.struct(F.lit(f"{m}:{level}").alias("step"), F.min(F.when(F.col(m) >= level, F.col("day"))).alias("day"))
        for m in MEASURES
        for level in range(1, HIGHEST_LEVEL + 1)
    ]
    steps = levels.groupBy(*JURISDICTION).agg(F.filter(F.array(*firsts), lambda s: s["day"].isNotNull()).alias("steps"))
    return steps.where(F.size("steps") > 0)


def restriction_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.2) -> DataFrame:
    """Lists of two or more steps that many jurisdictions took one after the other.

    A step is a measure and a level, such as 'stay_at_home:2'. Lists grow by one step
    at a time, and only those that ``least_share`` of the jurisdictions support grow on:
    no longer list can have more support than its beginning.
    """
    steps = first_steps(current_levels(spark, data_dir)).select(F.monotonically_increasing_id().alias("id"), "steps")
    steps = stored(steps, "restriction-steps")
    least = least_share * steps.count() - TOLERANCE
    taken = steps.select("id", F.explode("steps").alias("own"))
    lists = taken.select("id", F.array("own.step").alias("list"), F.col("own.day").alias("day"))
    found = []
    while True:
        later = F.filter("steps", lambda s: s["day"] > F.col("day"))
        grown = lists.join(steps, "id").select("id", "list", F.explode(later).alias("own"))
        grown = grown.select("id", F.array_append("list", F.col("own.step")).alias("list"), F.col("own.day").alias("day"))
        grown = stored(grown, "grown-lists")
        frequent = grown.groupBy("list").agg(F.count("*").alias("jurisdictions")).where(F.col("jurisdictions") >= least)
        frequent = stored(frequent, "frequent-lists")
        found.append(frequent)
        if frequent.isEmpty():
            break
        lists = grown.join(frequent.select("list"), "list")
    return reduce(DataFrame.union, found).select(F.col("list").alias("steps"), "jurisdictions")


RESTRICTION_SEQUENCES_SQL = "WITH RECURSIVE" + _LEVELS_SQL.strip().removeprefix("WITH") + """
, taken AS (
  SELECT c, s, measure || ':' || l AS step, min(day) AS day
  FROM long, (SELECT unnest([1, 2, 3, 4]) AS l) WHERE level >= l GROUP BY ALL
), supported AS (
  SELECT c, s, [step] AS steps, day FROM taken
  UNION ALL
  SELECT b.c, b.s, list_append(b.steps, t.step), t.day FROM supported b JOIN taken t ON (b.c, b.s) = (t.c, t.s) AND t.day > b.day
)
SELECT steps, count(*) AS jurisdictions FROM supported WHERE len(steps) > 1
GROUP BY steps HAVING count(*) >= 0.2 * (SELECT count(DISTINCT (c, s)) FROM taken)
"""


def phase_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the phases of a series begin that cost least, by dynamic programming over the last cut.

    A phase costs its squared deviations from its mean, a cut ``penalty`` variances times
    ln(length). Of equal solutions, the one whose last phase starts first is taken.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    per_cut = penalty * values.var() * np.log(n)
    best, last = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0] = -per_cut  # the first phase needs no cut
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        costs = best[:end] + spread + per_cut
        last[end] = np.flatnonzero(costs <= costs.min() + TOLERANCE)[0]
        best[end] = costs[last[end]]
    starts = [int(last[n])]
    while starts[-1]:
        starts.append(int(last[starts[-1]]))
    return starts[::-1]


def _phases(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    values = days["strictness"].to_numpy(float)
    starts = phase_starts(values)
    ends = [*starts[1:], len(days)]
    return pd.DataFrame(
        {
            "country": days["country"].iloc[0],
            "state": days["state"].iloc[0],
            "start_date": days["day"].iloc[starts].to_numpy(),
            "end_date": days["day"].iloc[[end - 1 for end in ends]].to_numpy(),
            "days": np.subtract(ends, starts),
            "mean_strictness": [values[start:end].mean() for start, end in zip(starts, ends)],
        }
    )


def restriction_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady strictness in each jurisdiction's history.

    Strictness is the sum of the seven levels; days on which one is unknown are left out.
    The search runs per jurisdiction, over one number per day.
    """
    ship_package(spark)
    strictness = reduce(Column.__add__, [F.col(m) for m in MEASURES])
    days = current_levels(spark, data_dir).select(*JURISDICTION, "day", strictness.alias("strictness"))
    return (
        days.where(F.col("strictness").isNotNull())
        .groupBy(*JURISDICTION)
        .applyInPandas(
            _phases, "country string, state string, start_date date, end_date date, days long, mean_strictness double"
        )
    )

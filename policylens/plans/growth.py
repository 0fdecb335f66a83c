"""Growth of confirmed cases under lockdown and without restrictions, per month and around each lockdown's start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policylens.functions.fields import valid_date
from policylens.operators.policy import cohort_name, filter_country_lines
from policylens.plans.common import lines_of
from policylens.schema import DEFAULT_COUNTRY, LEVEL_FIELD

CASES_FIELD = 32
# A field up to the next comma outside quotes; a quote left open runs to the end.
_FIELD = r'(?:[^",]++|"[^"]*+(?:"|\z))*+'


def _field(index: int) -> Column:
    """Text of field ``index`` of a line, quotes included; '' past the end."""
    return F.regexp_extract("line", rf"\A(?:{_FIELD},){{{index}}}({_FIELD})", 1)


def current_state_days(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """State, day, cohort and confirmed cases of the latest exported line of each state-day.

    Cases stand behind the notes, so commas inside quotes do not split here.
    """
    lines = filter_country_lines(lines_of(spark, data_dir, "exported_at"), country)
    dated = lines.withColumns({"state": _field(2), "day": valid_date(_field(4))}).where("state <> '' and day is not null")
    latest = dated.groupBy("state", "day").agg(F.max(F.struct("exported_at", "line")).alias("latest"))
    cases = _field(CASES_FIELD)
    levels = [_field(LEVEL_FIELD[m]).alias(m) for m in ("school_closing", "workplace_closing")]
    known = F.when(cases.rlike(r"\A[0-9]{1,12}\z"), cases.try_cast("long")).alias("cases")
    state_days = latest.select("state", "day", "latest.line").select("state", "day", known, *levels)
    return state_days.select("state", "day", cohort_name().alias("cohort"), "cases")


def cohort_case_growth(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, days: int = 7
) -> DataFrame:
    """Confirmed cases of each cohort's state-days per month, and of the same states ``days`` days later.

    A state-day counts if its cases are known then and later. Only one line per
    state-day reaches the window.
    """
    later = Window.partitionBy("state").orderBy(F.unix_date("day")).rangeBetween(days, days)
    compared = current_state_days(spark, data_dir, country).select(
        "cohort",
        F.date_format("day", "yyyyMM").alias("month"),
        "cases",
        F.max("cases").over(later).alias("cases_later"),
    ).dropna()
    sums = compared.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("state_days"), F.sum("cases").alias("cases"), F.sum("cases_later").alias("cases_later")
    )
    return sums.withColumn("growth", F.try_divide(F.col("cases_later").cast("double"), F.col("cases").cast("double")))


_SQL_FIELD = r'(?:[^",]|"[^"]*(?:"|$))*'

# DuckDB: current_state_days as c (state, d, cohort, cases).
_STATE_DAYS_SQL = """
WITH l AS (
  SELECT exported_at, line, {state} AS state, {date} AS date_stamp FROM response_lines
  WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$') AND line LIKE 'United States,%'
), latest AS (
  SELECT state, CAST(try_strptime(date_stamp, '%Y%m%d') AS DATE) AS d, arg_max(line, (exported_at, line)) AS line FROM l
  WHERE state <> '' AND regexp_full_match(date_stamp, '[0-9]{{8}}') AND try_strptime(date_stamp, '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2
), c AS (
  SELECT state, d, CASE {school} || {work} WHEN '3.003.00' THEN 'lockdown' WHEN '0.000.00' THEN 'control' END AS cohort,
         CASE WHEN regexp_full_match({cases}, '[0-9]{{1,12}}') THEN CAST({cases} AS BIGINT) END AS cases
  FROM latest
)
""".format(
    **{
        name: f"regexp_extract(line, '^(?:{_SQL_FIELD},){{{at}}}({_SQL_FIELD})', 1)"
        for name, at in (("state", 2), ("date", 4), ("school", 5), ("work", 8), ("cases", CASES_FIELD))
    }
)

COHORT_CASE_GROWTH_SQL = _STATE_DAYS_SQL + """
SELECT a.cohort, strftime(a.d, '%Y%m') AS month, count(*) AS state_days, CAST(sum(a.cases) AS BIGINT) AS cases,
       CAST(sum(b.cases) AS BIGINT) AS cases_later,
       CASE WHEN sum(a.cases) > 0 THEN CAST(sum(b.cases) AS DOUBLE) / CAST(sum(a.cases) AS DOUBLE) END AS growth
FROM c a JOIN c b ON a.state = b.state AND b.d = a.d + 7
WHERE a.cohort IS NOT NULL AND a.cases IS NOT NULL AND b.cases IS NOT NULL GROUP BY 1, 2
"""


def state_growth(state_days: DataFrame, days: int = 7) -> DataFrame:
    """Every day of each state with its cohort and how its cases grew in ``days`` days before and after it.

    A day without a line or cases keeps those of the day before, up to the state's last date.
    """
    by_day = Window.partitionBy("state").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    spans = state_days.select(
        "state", "cohort", F.last("cases", ignorenulls=True).over(by_day).alias("cases"), "day", until.alias("until")
    )
    panel = spans.select("state", "cohort", F.col("cases").cast("double"), F.explode(F.sequence("day", "until")).alias("day"))
    before = F.try_divide("cases", F.lag("cases", days).over(by_day))
    grown = panel.select("state", "day", "cohort", before.alias("before"), F.lag("cohort").over(by_day).alias("cohort_before"))
    return grown.withColumn("after", F.lead("before", days).over(by_day))


def nearest_controls(starts: DataFrame, controls: DataFrame) -> DataFrame:
    """``starts`` with ``control``: the state of ``controls`` whose growth on that day was nearest, null if none.

    Both are sorted by growth within a day; the nearest control is then the last one up
    to a start or the first one from it on, so no start meets all controls.
    """
    own = F.struct(F.col("before").alias("growth"), "state", "after")
    offered = controls.dropna(subset=["before"]).groupBy("day", "before").agg(F.min(own).alias("control"))
    both = starts.unionByName(offered, allowMissingColumns=True)
    up_to, from_on = (
        F.last("control", ignorenulls=True).over(
            Window.partitionBy("day").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for order in (F.asc("before"), F.desc("before"))
    )
    sides = both.withColumns({"low": up_to, "high": from_on}).where("state is not null")
    distance = {side: F.abs(F.col(f"{side}.growth") - F.col("before")) for side in ("low", "high")}
    ranked = [F.when(distance[s].isNotNull(), F.struct(distance[s].alias("distance"), f"{s}.state", s)) for s in distance]
    names = "struct<distance:double,state:string,control:struct<growth:double,state:string,after:double>>"
    nearest = F.array_min(F.array_compact(F.array(*[r.cast(names) for r in ranked])))
    return sides.select(*starts.columns, nearest["control"].alias("control"))


def matched_control_regions(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each start of a lockdown with the control state whose cases were growing most alike that day.

    Growth is cases divided by those a week earlier, on the day itself and a week later.
    A lockdown that a state's first line already reports counts as starting there.
    """
    growth = state_growth(current_state_days(spark, data_dir, country))
    starts = growth.where("cohort = 'lockdown' and cohort_before is distinct from 'lockdown'")
    matched = nearest_controls(starts.select("state", "day", "before", "after"), growth.where("cohort = 'control'"))
    return matched.select(
        "state",
        F.col("day").alias("start_date"),
        F.col("before").alias("growth_before"),
        F.col("after").alias("growth_after"),
        F.col("control.state").alias("control_state"),
        F.col("control.growth").alias("control_growth_before"),
        F.col("control.after").alias("control_growth_after"),
    )


MATCHED_CONTROL_REGIONS_SQL = _STATE_DAYS_SQL + """
, days AS (
  SELECT state, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c GROUP BY state
), panel AS (
  SELECT y.state, y.d,
         (SELECT arg_max(coalesce(cohort, 'none'), c.d) FROM c WHERE c.state = y.state AND c.d <= y.d) AS cohort,
         (SELECT arg_max(cases, c.d) FROM c WHERE c.state = y.state AND c.d <= y.d AND cases IS NOT NULL) AS cases
  FROM days y
), g AS (
  SELECT p.state, p.d, p.cohort, CASE WHEN q.cases > 0 THEN CAST(p.cases AS DOUBLE) / q.cases END AS growth
  FROM panel p LEFT JOIN panel q ON q.state = p.state AND q.d = p.d - 7
), starts AS (
  SELECT g.* FROM g LEFT JOIN g b ON b.state = g.state AND b.d = g.d - 1
  WHERE g.cohort = 'lockdown' AND b.cohort IS DISTINCT FROM 'lockdown'
), matched AS (
  SELECT s.state, s.d, s.growth, k.state AS control_state, k.growth AS control_growth
  FROM starts s LEFT JOIN g k ON k.d = s.d AND k.cohort = 'control' AND abs(k.growth - s.growth) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.state, s.d ORDER BY abs(k.growth - s.growth), k.state) = 1
)
SELECT m.state, m.d, m.growth, a.growth, control_state, control_growth, b.growth
FROM matched m LEFT JOIN g a ON a.state = m.state AND a.d = m.d + 7
LEFT JOIN g b ON b.state = m.control_state AND b.d = m.d + 7
"""

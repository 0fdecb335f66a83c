"""Plain comma split, guard and cohort projection on hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from policylens.functions.text import cohort_line
from policylens.operators.policy import (
    filter_cohort,
    filter_country_lines,
    filter_well_formed,
    parse_policy,
    project_cohort,
)

# Fields 9-25 of a full line, and what the cohort keeps of them.
T = "1,wn,2.00,1,en,4.00,1,gn,1.00,1,tn,2.00,0,hn,1.00,0,mn"
V = "wn,2.00,en,4.00,gn,1.00,tn,2.00,hn,1.00,mn"

CASES = {
    "A1": f"United States,USA,Ohio,US_OH,20200401,3.00,1,sn,3.00,{T}",
    "A2": f"United States,USA,Ohio,US_OH,20200101,0.00,,,0.00,{T}",
    "A3": f"United States,USA,Ohio,US_OH,20200101,0.00,,,0.00,{T},x,y",
    "A4": f"United States,USA,,,20200101,0.00,,,0.00,{T}",
    "A5": f"United States,USA,A:B,US_AB,20200101,0.00,,,0.00,{T}",
    "A6": f"United States,USA,Utah,US_UT,20200401,3.00,1,sn,0.00,{T}",
    "A7": f"United States,USA,Utah,US_UT,20200401,3.0,1,sn,3.00,{T}",
    "A8": f"United States Virgin Islands,VIR,,,20200101,0.00,,,0.00,{T}",
    "A9": f'"United States",USA,Utah,US_UT,20200101,0.00,,,0.00,{T}',
    "A10": f"united states,USA,Utah,US_UT,20200101,0.00,,,0.00,{T}",
    "A11": "CountryName,CountryCode,RegionName,RegionCode,Date",
    "A12": f'United States,USA,Iowa,US_IA,20200401,3.00,1,"a, b",3.00,{T}',
    "A13": 'United States,USA,Iowa,US_IA,20200402,3.00,1,sn,3.00,1,"a, b",2.00,1,en,4.00,1,gn,1.00,1,tn,2.00,0,hn,1.00,0,mn',
    "A14": "United States,USA,Utah,US_UT,20200401,3.00,,,,,,",
    "D1": ",,,",
    "D2": "United States,USA,Ohio,US_OH,20200401,3.00,1,sn,3.00",
}


def _lines(spark, names):
    return spark.createDataFrame([(n, CASES[n]) for n in names], "case string, line string")


def _cohort_lines(spark, cohort):
    lines = filter_country_lines(_lines(spark, list(CASES)))
    rows = filter_cohort(filter_well_formed(parse_policy(lines, keep=("case",))), cohort)
    out = project_cohort(rows, keep=("case",)).select("case", cohort_line().alias("text"))
    return {r.case: r.text for r in out.collect()}


def test_country_filter_is_exact_text(spark):
    kept = {r.case for r in filter_country_lines(_lines(spark, list(CASES))).collect()}
    assert kept == {"A1", "A2", "A3", "A4", "A5", "A6", "A7", "A12", "A13", "A14", "D2"}


def test_lockdown_cohort_lines(spark):
    assert _cohort_lines(spark, "lockdown") == {
        "A1": f"Ohio:20200401,\t3.00,sn,3.00,{V}",
        "A13": 'Iowa:20200402,\t3.00,sn,3.00,"a, b",1,en,1,gn,1,tn,0,hn,0',
        "D2": "Ohio:20200401,\t3.00,sn,3.00,,,,,,,,,,,",
    }


def test_control_cohort_lines(spark):
    assert _cohort_lines(spark, "control") == {
        "A2": f"Ohio:20200101,\t0.00,,0.00,{V}",
        "A3": f"Ohio:20200101,\t0.00,,0.00,{V}",
        "A4": f":20200101,\t0.00,,0.00,{V}",
        "A5": f"A:B:20200101,\t0.00,,0.00,{V}",
    }


def test_field_counts(spark):
    df = parse_policy(_lines(spark, ["A14", "D1", "A11", "A1"]), keep=("case",))
    got = {r.case: r.n_fields for r in df.select("case", "n_fields").collect()}
    assert got == {"A14": 6, "D1": 0, "A11": 5, "A1": 26}


def test_missing_fields_are_empty_not_null(spark):
    df = parse_policy(spark.createDataFrame([("",), ("a",)], "line string"))
    nulls = df.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)
    assert sorted(r.country for r in df.collect()) == ["", "a"]


def test_well_formed_guard(spark):
    df = filter_well_formed(parse_policy(_lines(spark, ["A14", "D1", "A11", "A1"]), keep=("case",)))
    assert {r.case for r in df.collect()} == {"A1"}


def test_valid_dates_levels_and_utc_days(spark):
    import datetime

    from policylens.functions.fields import numeric_level, utc_date, valid_date

    texts = ["20200229", "20210229", "20201301", "2020-01-01", " 20200101", "2020010", "", "20221231"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(valid_date("t").alias("d")).collect()]
    assert got == [
        datetime.date(2020, 2, 29), None, None, None, None, None, None, datetime.date(2022, 12, 31)
    ]
    levels = spark.createDataFrame([(x,) for x in ["3.00", "3", "3.", "NA", "", "-1", "2.5"]], "t string")
    assert [r.v for r in levels.select(numeric_level("t").alias("v")).collect()] == [3.0, 3.0, None, None, None, None, 2.5]
    stamps = spark.createDataFrame(
        [(datetime.datetime(2021, 3, 2, 3, 0),)], "ts timestamp"
    )
    # 03:00 UTC on 2 March is still 1 March in Los Angeles; the UTC day must not move.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        utc = stamps.select(utc_date("ts").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == datetime.date(2021, 3, 2)

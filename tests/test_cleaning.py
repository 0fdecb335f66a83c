"""Cleaned policy records, cited links and matched control states on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from policylens.plans import cleaning
from policylens.plans.growth import nearest_controls, state_growth

SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'exported_at' else 'string'}" for c in cleaning.ROW_COLUMNS)


def policy_table(spark, folder, *rows: dict):
    """A policy_rows table with the given columns set and all others null."""
    full = [{"source_file": "a.csv", "exported_at": datetime(2020, 5, 1), **row} for row in rows]
    values = [tuple(row.get(c) for c in cleaning.ROW_COLUMNS) for row in full]
    spark.createDataFrame(values, SCHEMA).write.parquet(f"{folder}/policy_rows.parquet")
    return str(folder)


def test_odd_spellings_are_cleaned_and_the_rest_is_set_aside(spark, tmp_path):
    ohio = {"country": "United States", "state": " Ohio\t", "date_stamp": "2020-03-01", "school_closing": "3.000"}
    rows = [
        ohio,
        ohio,
        {"country": "UNITED STATES\n", "date_stamp": "20200301", "school_closing": "5", "stay_at_home_flag": "1"},
        {"country": "united states", "date_stamp": "20200230", "school_closing_notes": " kept "},
        {"country": "United States", "date_stamp": "20200302", "school_closing": "3."},
        {"country": " \r\n", "date_stamp": "never"},
        {"date_stamp": "20200301"},
        {"country": "Peru", "date_stamp": "2020-0301"},
    ]
    folder = policy_table(spark, tmp_path, *rows)
    clean = cleaning.clean_policy_table(spark, folder, f"{tmp_path}/out")
    assert dict(clean.dtypes)["school_closing"] == "int"
    got = clean.select("country", "state", "date", "school_closing", "stay_at_home_flag").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("United States", "", date(2020, 3, 1), None, 1),
        ("United States", "", date(2020, 3, 2), None, None),
        ("United States", "Ohio", date(2020, 3, 1), 3, None),
    ]
    aside = spark.read.parquet(f"{tmp_path}/out/quarantined").select("reason", "country", "date_stamp", "school_closing_notes")
    assert sorted(map(tuple, aside.collect()), key=str) == [
        ("country", " \r\n", "never", None),
        ("country", None, "20200301", None),
        ("date", "Peru", "2020-0301", None),
        ("date", "united states", "20200230", " kept "),
    ]


def test_links_end_where_the_sentence_goes_on(spark, tmp_path):
    note = 'See (https://a.example/x?u=http://b.example/y). Or HTTP://C.example/z"q" http://... <http://d.example>'
    rows = [
        {"country": "Peru", "date_stamp": "20200301", "school_closing_notes": note, "stay_at_home_notes": "http://d.example!"},
        {"country": "Peru", "date_stamp": "soon", "state": "", "school_closing_notes": "http://d.example x"},
        {"country": "Peru", "date_stamp": "soon", "school_closing_notes": "http://d.example http://d.example"},
    ]
    links = cleaning.note_source_links(spark, policy_table(spark, tmp_path, *rows))
    day = date(2020, 3, 1)
    assert sorted(map(tuple, links.collect())) == [
        ("HTTP://C.example/z", 1, 1, ["school_closing"], day, day),
        ("http://d.example", 2, 1, ["school_closing", "stay_at_home"], day, day),
        ("https://a.example/x?u=http://b.example/y", 1, 1, ["school_closing"], day, day),
    ]


def test_nearest_control_takes_the_smaller_name_on_ties(spark):
    day, later = date(2020, 3, 1), date(2020, 3, 2)
    schema = "state string, day date, before double, after double"
    starts = [("S", day, 2.0, 1.0), ("T", day, None, 1.0), ("U", later, 2.0, None), ("V", day, 9.0, None)]
    controls = [("C", day, 1.5, 7.0), ("B", day, 2.5, 8.0), ("A", day, 2.5, None), ("D", day, None, 1.0)]
    found = nearest_controls(spark.createDataFrame(starts, schema), spark.createDataFrame(controls, schema))
    got = {r["state"]: r["control"] and (r["control"]["state"], r["control"]["after"]) for r in found.collect()}
    assert got == {"S": ("A", None), "T": None, "U": None, "V": ("A", None)}


def test_missing_days_keep_cohort_and_cases(spark):
    days = [
        ("S", date(2020, 3, 1), "control", 10),
        ("S", date(2020, 3, 3), "lockdown", None),
        ("S", date(2020, 3, 9), None, 40),
    ]
    growth = state_growth(spark.createDataFrame(days, "state string, day date, cohort string, cases long"))
    got = {r["day"].day: (r["cohort"], r["before"], r["after"]) for r in growth.collect()}
    assert len(got) == 9
    assert got[2] == ("control", None, 4.0)
    assert got[8] == ("lockdown", 1.0, None)
    assert got[9] == (None, 4.0, None)

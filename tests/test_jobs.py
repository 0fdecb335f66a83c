"""Stage jobs through real files: formats, ordering, failures, resume, incremental runs."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
import tempfile

import pytest

from policylens import fs
from policylens.plans import incremental, jobs
from policylens.sources.files import read_lines
from tests.test_fields import CASES, T, V


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="policylens-jobs-")


def write_export(root: str, name: str, lines: list[str], bom: bool = False) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + "".join(line + "\n" for line in lines))


def exports_with_cases() -> str:
    root = new_folder()
    header = "CountryName,CountryCode,RegionName,RegionCode,Date"
    names = ["A1", "A2", "A3", "A4", "A5", "A6", "A7", "A8", "A9", "A10", "A12", "A13", "A14", "D1"]
    write_export(root, "exports/2020-04-02/responses.csv", [header] + [CASES[n] for n in names], bom=True)
    # An unfinished upload and a hidden file: readers must skip both.
    write_export(root, "exports/2020-04-02/_upload.csv.tmp", [CASES["A2"]])
    write_export(root, "exports/2020-04-02/.hidden.csv", [CASES["A2"]])
    return root


def lines_of(spark, path) -> list[str]:
    return sorted(r.line for r in read_lines(spark, path, keep_bom=False).collect())


def test_staged_run_outputs(spark):
    exports, base = exports_with_cases(), new_folder() + "/run"
    ranking = [tuple(r) for r in jobs.staged_run(spark, exports, base).collect()]
    folders = jobs.stage_folders(base)
    assert len(lines_of(spark, folders["country"])) == 10
    assert lines_of(spark, folders["lockdown"]) == sorted(
        [f"Ohio:20200401,\t3.00,sn,3.00,{V}", 'Iowa:20200402,\t3.00,sn,3.00,"a, b",1,en,1,gn,1,tn,0,hn,0']
    )
    assert lines_of(spark, folders["control"]) == sorted(
        [f"Ohio:20200101,\t0.00,,0.00,{V}"] * 2
        + [f":20200101,\t0.00,,0.00,{V}", f"A:B:20200101,\t0.00,,0.00,{V}"]
    )
    counts = [r.line for r in read_lines(spark, folders["counts"], keep_bom=False).collect()]
    assert counts == [":\t1", "A:\t1", "Ohio:\t2"]
    assert ranking == [("Ohio", 2), ("", 1), ("A", 1)]
    for folder in folders.values():
        assert fs.is_complete(spark, folder)


def test_existing_stage_folder_fails(spark):
    exports, base = exports_with_cases(), new_folder() + "/run"
    os.makedirs(base + "/counts")
    with pytest.raises(FileExistsError):
        jobs.staged_run(spark, exports, base)
    assert not os.path.exists(base + "/country")


def test_rerun_into_same_base_fails(spark):
    exports, base = exports_with_cases(), new_folder() + "/run"
    jobs.staged_run(spark, exports, base).collect()
    with pytest.raises(FileExistsError):
        jobs.staged_run(spark, exports, base)


def test_missing_input_fails(spark):
    with pytest.raises(jobs.StageFailed):
        jobs.staged_run(spark, new_folder() + "/absent", new_folder() + "/run")


def test_ranking_order_and_ties(spark):
    root = new_folder()
    counts = {"alpha": 1, "Washington DC": 3, "Wyoming": 1, "Ohio": 2, "": 4, "Texas": 1,
              "Utah": 5, "Maine": 1, "Washington": 3, "Idaho": 1, "Iowa": 2, "Alaska": 1}
    cohort = [f"{s}:20200101,\t0.00,,0.00,{V}" for s, n in counts.items() for _ in range(n)]
    write_export(root, "control/part-m-00000", cohort)
    got = jobs.rank_cohort(spark, root + "/control", root + "/counts", root + "/ranking")
    assert [r.line for r in read_lines(spark, root + "/counts", keep_bom=False).collect()] == [
        ":\t4", "Alaska:\t1", "Idaho:\t1", "Iowa:\t2", "Maine:\t1", "Ohio:\t2", "Texas:\t1",
        "Utah:\t5", "Washington DC:\t3", "Washington:\t3", "Wyoming:\t1", "alpha:\t1",
    ]
    assert [tuple(r) for r in got.collect()] == [
        ("Utah", 5), ("", 4), ("Washington", 3), ("Washington DC", 3), ("Iowa", 2), ("Ohio", 2),
        ("Alaska", 1), ("Idaho", 1), ("Maine", 1), ("Texas", 1),
    ]


def test_state_and_date_empty_counts_under_empty_state(spark):
    root = new_folder()
    write_export(root, "control/part-m-00000", [f":,\t0.00,,0.00,{V}", f"Ohio:20200101,\t0.00,,0.00,{V}"])
    got = [tuple(r) for r in jobs.rank_cohort(spark, root + "/control", root + "/c", root + "/r").collect()]
    assert sorted(got) == [("", 1), ("Ohio", 1)]


def test_resume_replaces_incomplete_stage(spark):
    exports, base = exports_with_cases(), new_folder() + "/run"
    expected = [tuple(r) for r in jobs.staged_run(spark, exports, new_folder() + "/whole").collect()]
    folders = jobs.stage_folders(base)
    jobs.extract_country(spark, exports, folders["country"])
    # A control folder left by a stopped writer: a part file and no success marker.
    fs.write_text(spark, folders["control"] + "/part-00000", "Ohio:20200101,\tjunk\n")
    got = [tuple(r) for r in jobs.resume_staged_run(spark, exports, base).collect()]
    assert got == expected
    assert lines_of(spark, folders["control"]).count(f"Ohio:20200101,\t0.00,,0.00,{V}") == 2
    assert all(not line.endswith("junk") for line in lines_of(spark, folders["control"]))
    # A second resume finds every stage complete and changes nothing.
    again = [tuple(r) for r in jobs.resume_staged_run(spark, exports, base).collect()]
    assert again == expected


def test_command_line_exit_codes():
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    exports, base = exports_with_cases(), new_folder() + "/run"
    ok = subprocess.run([sys.executable, "-m", "policylens", "staged-run", exports, base], env=env,
                        capture_output=True, text=True, timeout=600)
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert ok.stdout.splitlines()[0] == "Ohio\t2"
    again = subprocess.run([sys.executable, "-m", "policylens", "staged-run", exports, base], env=env,
                           capture_output=True, text=True, timeout=600)
    assert again.returncode != 0


def test_incremental_runs(spark):
    exports, base = new_folder(), new_folder() + "/inc"
    write_export(exports, "exports/2020-04-02/responses.csv", ["h", CASES["A2"], CASES["A1"]])
    assert [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()] == [("Ohio", 1)]
    write_export(exports, "exports/2020-04-03/responses.csv", ["h", CASES["A2"], CASES["A4"]])
    first = [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()]
    assert first == [("Ohio", 2), ("", 1)]
    before = sorted(os.listdir(base))
    # Nothing new: nothing changes.
    assert [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()] == first
    assert sorted(os.listdir(base)) == before
    assert len(lines_of(spark, base + "/control")) == 3
    assert len(lines_of(spark, base + "/lockdown")) == 1


def test_incremental_run_that_fails_changes_nothing(spark, monkeypatch):
    exports, base = new_folder(), new_folder() + "/inc"
    write_export(exports, "exports/2020-04-02/responses.csv", ["h", CASES["A2"]])
    incremental.incremental_run(spark, exports, base).collect()
    write_export(exports, "exports/2020-04-03/responses.csv", ["h", CASES["A2"]])

    def fail(*_):
        raise OSError("disk full")

    for step in ("write_counts", "write_ranking"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(incremental, step, fail)
            incremental.incremental_run(spark, exports, base)
        assert len(lines_of(spark, base + "/control")) == 1
        assert lines_of(spark, base + "/counts") == ["Ohio:\t1"]
    assert [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()] == [("Ohio", 2)]


def test_incremental_run_counts_the_stored_cohort_without_an_earlier_counts_file(spark):
    exports, base = new_folder(), new_folder() + "/inc"
    write_export(exports, "exports/2020-04-02/responses.csv", ["h", CASES["A2"]])
    incremental.incremental_run(spark, exports, base).collect()
    fs.rename(spark, base + "/counts", base + "/_history/moved-by-test")
    write_export(exports, "exports/2020-04-03/responses.csv", ["h", CASES["A2"]])
    assert [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()] == [("Ohio", 2)]


def test_partitioned_export_rerun_replaces_only_its_partitions(spark, tables_dir):
    from pyspark.sql import functions as F

    from policylens.plans import outputs

    path = new_folder() + "/table"
    first = {(r.cohort, r.state): r.rows for r in outputs.cohort_partitioned_export(spark, tables_dir, path).collect()}
    control = {k: v for k, v in first.items() if k[0] == "control"}
    # Rewrite only the lockdown partitions from a copy that holds lockdown rows alone.
    lockdown_only = spark.read.parquet(path).where(F.col("cohort") == "lockdown")
    staged = new_folder() + "/lockdown"
    lockdown_only.write.parquet(staged)
    outputs.write_cohort_table(spark.read.parquet(staged), path)
    after = {(r.cohort, r.state): r.rows for r in spark.read.parquet(path).groupBy("cohort", "state").count()
             .withColumnRenamed("count", "rows").collect()}
    assert {k: v for k, v in after.items() if k[0] == "control"} == control
    assert after == first


def test_read_lines_keeps_byte_order_mark_and_skips_hidden_files(spark):
    root = new_folder()
    write_export(root, "a/one.csv", ["head,er", "", "  ", "x,y"], bom=True)
    write_export(root, "b/two.csv", ["head,er", "z"])
    write_export(root, "b/_three.csv", ["hidden"])
    write_export(root, "b/.four.csv", ["hidden"])
    kept = sorted(r.line for r in read_lines(spark, root).collect())
    assert kept == sorted(["﻿head,er", "", "  ", "x,y", "head,er", "z"])
    plain = sorted(r.line for r in read_lines(spark, root, keep_bom=False).collect())
    assert plain == sorted(["head,er", "", "  ", "x,y", "head,er", "z"])


def test_marked_first_line_is_not_the_country(spark):
    root = new_folder()
    write_export(root, "a b/one.csv", [CASES["A2"], CASES["A2"], CASES["A4"]], bom=True)
    write_export(root, "two.csv", [CASES["A2"]], bom=True)
    write_export(root, "three.csv", [CASES["A2"]])
    assert lines_of(spark, root).count(CASES["A2"]) == 4
    jobs.extract_country(spark, root, root + "-out/country")
    assert lines_of(spark, root + "-out/country") == sorted([CASES["A2"]] * 2 + [CASES["A4"]])
    assert sorted(tuple(r) for r in incremental.incremental_run(spark, root, root + "-out/inc").collect()) == [
        ("", 1), ("Ohio", 2),
    ]


def test_lines_are_read_once_with_their_marks(spark):
    root = new_folder()
    write_export(root, "one.csv", ["head", "x"], bom=True)
    plan = read_lines(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan


COLON_LINE = f"United States,USA,A:B,x,2020:01:02,0.00,,,0.00,{V}"


def test_colons_in_state_and_date_come_back_unchanged(spark):
    root = new_folder()
    write_export(root, "exports/one.csv", [COLON_LINE, CASES["A2"]])
    jobs.extract_country(spark, root + "/exports", root + "/country")
    jobs.extract_cohort(spark, root + "/country", root + "/control", "control")
    rows = jobs.read_cohort(spark, root + "/control").collect()
    assert sorted((r.state, r.date_stamp) for r in rows) == [("A:B", "2020:01:02"), ("Ohio", "20200101")]
    assert len(lines_of(spark, root + "/control")) == 2
    ranking = incremental.incremental_run(spark, root + "/exports", root + "/inc").collect()
    assert [tuple(r) for r in ranking] == [("A:B", 1), ("Ohio", 1)]


def dropped_exports() -> tuple[str, list[str]]:
    """Three drops on different days; the second has two files and repeats lines of the others."""
    root = new_folder()
    files = {"1/a.csv": ["h", CASES["A2"], CASES["A1"]], "2/a.csv": [CASES["A2"], CASES["A4"]],
             "2/b.csv": [CASES["A2"], CASES["A1"], COLON_LINE], "3/a.csv": [CASES["A2"]]}
    for name, lines in files.items():
        write_export(root, name, lines)
        os.utime(f"{root}/{name}", (86400 * int(name[0]),) * 2)
    return root, list(files)


def outputs_of(spark, base: str) -> dict[str, list[str]]:
    return {name: lines_of(spark, f"{base}/{name}") for name in ("lockdown", "control", "counts", "ranking")}


def test_withdrawn_drop_leaves_what_a_run_without_it_stores(spark, monkeypatch):
    exports, files = dropped_exports()
    base, without = new_folder() + "/inc", new_folder() + "/inc"
    incremental.incremental_run(spark, exports + "/1", base).collect()
    incremental.incremental_run(spark, exports, base).collect()
    before = outputs_of(spark, base)

    def fail(*_):
        raise OSError("disk full")

    for step in ("write_ranking", "_commit"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(incremental, step, fail)
            incremental.withdraw_drop(spark, base)
        assert outputs_of(spark, base) == before

    report = {(r.cohort, r.state): tuple(r)[2:] for r in incremental.withdraw_drop(spark, base).collect()}
    assert report == {("control", "Ohio"): (4, 2, 2), ("control", ""): (1, 1, 0), ("control", "A:B"): (1, 1, 0),
                      ("lockdown", "Ohio"): (2, 1, 1)}
    for folder in ("1", "3"):
        incremental.incremental_run(spark, f"{exports}/{folder}", without).collect()
    after = outputs_of(spark, base)
    assert after == outputs_of(spark, without)
    # Again, and a later run with nothing new: no change.
    drop = datetime.datetime.fromtimestamp(2 * 86400)
    assert {r.rows_withdrawn for r in incremental.withdraw_drop(spark, base, drop).collect()} == {0}
    incremental.incremental_run(spark, exports, base).collect()
    assert outputs_of(spark, base) == after


def test_stopped_withdrawal_is_finished_by_the_next_run(spark, monkeypatch):
    exports, _ = dropped_exports()
    base = new_folder() + "/inc"
    incremental.incremental_run(spark, exports, base).collect()
    moved, rename = [], fs.rename

    def stop_midway(spark, source, target):
        if "_staging" in source and len(moved) >= 3:
            raise OSError("stopped")
        moved.append(target)
        rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fs, "rename", stop_midway)
        incremental.withdraw_drop(spark, base)
    assert [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()] == [("Ohio", 2)]
    assert len(lines_of(spark, base + "/control")) == 2


def test_incremental_runs_with_spaces_in_paths(spark):
    exports, base = new_folder(), new_folder() + "/inc"
    write_export(exports, "exports/day one/responses.csv", ["h", CASES["A2"]])
    assert [tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()] == [("Ohio", 1)]
    write_export(exports, "exports/day two/responses.csv", ["h", CASES["A4"]])
    assert sorted(tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()) == [("", 1), ("Ohio", 1)]
    assert sorted(tuple(r) for r in incremental.incremental_run(spark, exports, base).collect()) == [("", 1), ("Ohio", 1)]


def test_quarantine_and_one_pass_cohort_folders(spark, tables_dir):
    from pyspark.sql import functions as F

    from policylens.plans import outputs

    out = new_folder() + "/q"
    rows = outputs.line_quarantine(spark, tables_dir, out).collect()
    stored = spark.read.parquet(out)
    accepted = stored.where(F.col("outcome") == "accepted")
    quarantined = stored.where(F.col("outcome") == "quarantined")
    assert accepted.count() == sum(1 for r in rows if r.accepted)
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"too_few_fields", "empty_country"}
    assert {"_SUCCESS", "outcome=accepted", "outcome=quarantined"} <= set(os.listdir(out))

    base = new_folder() + "/both"
    cohort_rows = outputs.both_cohorts_one_pass(spark, tables_dir, base).collect()
    for cohort in ("lockdown", "control"):
        text = lines_of(spark, f"{base}/{cohort}")
        assert len(text) == sum(1 for r in cohort_rows if r.cohort == cohort)
        assert all(",\t" in t for t in text)
        assert fs.is_complete(spark, f"{base}/{cohort}")


def test_command_line_resume_and_incremental():
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    exports = exports_with_cases()

    def run(*args):
        return subprocess.run([sys.executable, "-m", "policylens", *args], env=env,
                              capture_output=True, text=True, timeout=600)

    base = new_folder() + "/run"
    first = run("resume", exports, base)
    assert first.returncode == 0, first.stderr[-2000:]
    again = run("resume", exports, base)
    assert again.returncode == 0 and again.stdout == first.stdout
    inc = new_folder() + "/inc"
    one = run("incremental", exports, inc)
    two = run("incremental", exports, inc)
    assert one.returncode == 0 and two.returncode == 0, one.stderr[-2000:]
    assert one.stdout == two.stdout and one.stdout.splitlines()[0] == "Ohio\t2"

"""Ranking order, the counts file order and ties at the cut."""

from __future__ import annotations

from policylens.functions.text import counts_key, counts_line, ranking_line
from policylens.operators.ranking import top_states

COUNTS = [
    ("alpha", 1), ("Washington DC", 3), ("Wyoming", 1), ("Ohio", 2), ("", 4), ("Texas", 1),
    ("Utah", 5), ("Maine", 1), ("Washington", 3), ("Idaho", 1), ("Iowa", 2), ("Alaska", 1),
]


def test_top_ten_breaks_ties_by_state(spark):
    df = spark.createDataFrame(COUNTS, "state string, entries bigint")
    got = [r.text for r in top_states(df, 10).select(ranking_line().alias("text")).collect()]
    assert got == [
        "Utah\t5", "\t4", "Washington\t3", "Washington DC\t3", "Iowa\t2", "Ohio\t2",
        "Alaska\t1", "Idaho\t1", "Maine\t1", "Texas\t1",
    ]


def test_counts_file_sorts_with_colon(spark):
    df = spark.createDataFrame(COUNTS, "state string, entries bigint")
    got = [r.t for r in df.orderBy(counts_key()).select(counts_line().alias("t")).collect()]
    assert got == [
        ":\t4", "Alaska:\t1", "Idaho:\t1", "Iowa:\t2", "Maine:\t1", "Ohio:\t2", "Texas:\t1",
        "Utah:\t5", "Washington DC:\t3", "Washington:\t3", "Wyoming:\t1", "alpha:\t1",
    ]


def test_fewer_states_than_k(spark):
    df = spark.createDataFrame([("", 1), ("A", 1), ("Ohio", 2)], "state string, entries bigint")
    assert [tuple(r) for r in top_states(df, 10).collect()] == [("Ohio", 2), ("", 1), ("A", 1)]
    empty = spark.createDataFrame([], "state string, entries bigint")
    assert top_states(empty, 10).collect() == []


def test_sorted_counts_and_sinks_keep_file_order(spark, tables_dir):
    from policylens.plans import steps

    ordered = [tuple(r) for r in steps.sorted_control_counts(spark, tables_dir).collect()]
    assert ordered == sorted(ordered, key=lambda r: (-r[1], r[0].encode("utf-8")))
    counts = [r.line for r in steps.sink_state_counts(spark, tables_dir).orderBy("position").collect()]
    assert counts == sorted(counts, key=lambda line: line.split("\t")[0].encode("utf-8"))


def test_run_rankings_are_one_file_per_good_run(spark, tables_dir):
    import os
    import tempfile

    from policylens.plans import stored

    out = tempfile.mkdtemp(prefix="rankings-") + "/out"
    top = stored.rank_stored_counts(spark, tables_dir, output=out).collect()
    runs = {r.run_folder for r in top}
    folders = [d for d in os.listdir(out + "/rankings") if d.startswith("run_folder=")]
    assert len(folders) == len(runs)
    for d in folders:
        files = [f for f in os.listdir(f"{out}/rankings/{d}") if f.startswith("part-")]
        assert len(files) == 1
        with open(f"{out}/rankings/{d}/{files[0]}", encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        counts = [int(x.rsplit("\t", 1)[1]) for x in lines]
        assert counts == sorted(counts, reverse=True) and 0 < len(lines) <= 10
    failed = spark.read.parquet(out + "/failed_runs").collect()
    assert failed and all(r.first_bad_line for r in failed)
    assert not runs & {r.run_folder for r in failed}


def test_many_run_rankings_are_written_by_several_tasks(spark, tmp_path):
    from policylens.plans import stored

    lines = [(f"runs/{run:03d}", f"{state}:\t{count}") for run in range(200) for state, count in (("B", 1), ("A", 1), ("C", 2))]
    lines += [(None, "A:\t1"), ("runs/bad", "A:\t1"), ("runs/bad", "B:\tx"), ("runs/twice", "A:\t1"), ("runs/twice", "A:\t1")]
    rows = [(i, run, "counts/part-0", text) for i, (run, text) in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_id long, run_folder string, source_file string, line string")
    table.write.parquet(str(tmp_path / "count_lines.parquet"))
    top = stored.rank_stored_counts(spark, str(tmp_path), output=str(tmp_path / "out")).collect()
    ranked = {}
    for r in sorted(top, key=lambda r: r.position):
        ranked.setdefault(r.run_folder, []).append((r.position, r.state, r.entries))
    assert len(ranked) == 202 and ranked["runs/000"] == [(1, "C", 2), (2, "A", 1), (3, "B", 1)]
    assert ranked[None] == [(1, "A", 1)] and ranked["runs/twice"] == [(1, "A", 1), (2, "A", 1)]
    files = list((tmp_path / "out/rankings").glob("run_folder=*/part-*"))
    assert len(files) == 202
    by_task = [sum(f.name.startswith(task) for f in files) for task in {f.name[:10] for f in files}]
    assert len(by_task) > 2 and max(by_task) < 101


def test_a_long_run_is_cut_short_before_it_is_shuffled(spark, tmp_path, monkeypatch):
    from policylens.plans import stored

    rows = [(i, "runs/long", "counts/part-0", f"S{i:04d}:\t{i % 700}") for i in range(2000)]
    rows += [(2000, "runs/bad", "counts/part-0", "A:\t9"), (2001, "runs/bad", "counts/part-0", "B:\tx")]
    table = spark.createDataFrame(rows, "line_id long, run_folder string, source_file string, line string")
    table.write.parquet(str(tmp_path / "count_lines.parquet"))
    plans, store = [], stored.stored

    def noted(frame, purpose):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return store(frame, purpose)

    monkeypatch.setattr(stored, "stored", noted)
    largest = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Failed runs too many to broadcast are joined by a shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        top = stored.rank_stored_counts(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", largest)
    assert "row_number(), 10, Partial" in plans[0]
    assert {r.run_folder for r in top} == {"runs/long"} and len(top) == 10
    assert [r.state for r in sorted(top, key=lambda r: r.position)][:3] == ["S0699", "S1399", "S0698"]

"""Approximate queries against exact answers, within their stated bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from policylens.operators.policy import filter_cohort
from policylens.operators.ranking import count_by_state
from policylens.plans import estimates, records, timeline
from policylens.plans.common import country_lines, lines_of
from policylens.plans.estimates import heavy_hitters


def test_heavy_hitters_on_skewed_keys(spark):
    # One key holds a third of the rows, a long tail holds the rest.
    rows = [("hot",)] * 3000 + [("warm",)] * 600 + [(f"k{i % 700}",) for i in range(5400)]
    df = spark.createDataFrame(rows, "state string").repartition(7)
    got = {r.state: r.est_entries for r in heavy_hitters(df, "state", 0.05, 0.005).collect()}
    n = len(rows)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.005 * n
    assert abs(got["warm"] - 600) <= 0.005 * n


def test_approx_top_control_states(spark, tables_dir):
    exact = count_by_state(filter_cohort(country_lines(spark, tables_dir), "control")).collect()
    n = sum(r.entries for r in exact)
    exact = {r.state: r.entries for r in exact}
    got = {r.state: r.est_entries for r in estimates.approx_top_control_states(spark, tables_dir).collect()}
    for state, entries in exact.items():
        if entries >= 0.05 * n:
            assert state in got
        if entries < 0.025 * n:
            assert state not in got
    for state, est in got.items():
        assert abs(est - exact[state]) <= 0.005 * n


def test_sampled_state_counts_is_repeatable(spark, tables_dir):
    a = sorted(estimates.sampled_state_counts(spark, tables_dir).collect())
    b = sorted(estimates.sampled_state_counts(spark, tables_dir).collect())
    assert a == b
    assert all(r.est_entries % 100 == 0 for r in a)


def test_sample_does_not_depend_on_how_the_input_is_split(spark, tables_dir):
    whole = sorted(estimates.sampled_state_counts(spark, tables_dir).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(estimates.sampled_state_counts(spark, tables_dir).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_sampling_rate_is_about_one_percent(spark, tables_dir):
    lines = lines_of(spark, tables_dir)
    total = lines.count()
    sampled = lines.sample(False, 0.01, seed=7).count()
    assert abs(sampled - 0.01 * total) <= 5 * np.sqrt(0.01 * total) + 1


def test_approx_distinct_dates_per_state(spark, tables_dir):
    exact = {
        r.state: r.n
        for r in country_lines(spark, tables_dir)
        .groupBy("state")
        .agg(F.count_distinct("date_stamp").alias("n"))
        .collect()
    }
    got = {r.state: r.est_distinct_days for r in timeline.approx_distinct_dates_per_state(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_episode_quantiles_within_rank_bounds(spark, tables_dir):
    lengths = sorted(r.days for r in timeline.lockdown_episodes(spark, tables_dir).collect())
    got = timeline.approx_episode_length_quantiles(spark, tables_dir).first()
    n = len(lengths)
    assert got.episodes == n
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        ranks = [i for i, v in enumerate(lengths) if v == value]
        assert ranks, value
        assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_stationary_distribution(spark, tables_dir):
    rates = records.level_transition_rates(spark, tables_dir).collect()
    got = {r.level: r.share for r in records.stationary_level_distribution(spark, tables_dir).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    levels = sorted(got)
    index = {lvl: i for i, lvl in enumerate(levels)}
    p = np.zeros((len(levels), len(levels)))
    for r in rates:
        p[index[r.from_level], index[r.to_level]] = r.rate
    for i in range(len(levels)):
        if p[i].sum() == 0:
            p[i, i] = 1
    # Running average of uniform shares, by brute force.
    shares = np.full(len(levels), 1 / len(levels))
    running = np.zeros(len(levels))
    steps = 20000
    for _ in range(steps):
        running += shares
        shares = shares @ p
    running /= steps
    for lvl in levels:
        assert abs(got[lvl] - running[index[lvl]]) < 1e-3


def test_cesaro_limit_of_periodic_chain():
    p = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert np.allclose(records.cesaro_limit_shares(["a", "b"], p), [0.5, 0.5])
    absorbing = np.array([[1.0, 0.0], [0.5, 0.5]])
    assert np.allclose(records.cesaro_limit_shares(["a", "b"], absorbing), [1.0, 0.0])


def test_lockdown_overlap_with_one_state(spark):
    import os
    import tempfile

    import pandas as pd

    from policylens.plans import timeline

    # Made-up lockdown lines: Ohio 4 days, Iowa shares 2 of them, Utah 1, Maine none.
    def line(state, day):
        return f"United States,USA,{state},X,{day},3.00,1,n,3.00,1,a"

    lines = [line("Ohio", d) for d in ("20200301", "20200302", "20200303", "20200304")]
    lines += [line("Iowa", d) for d in ("20200302", "20200303", "20200310")] + [line("Iowa", "20200302")]
    lines += [line("Utah", "20200304"), line("Maine", "20200401")]
    folder = tempfile.mkdtemp(prefix="overlap-")
    pd.DataFrame(
        {"line_id": range(len(lines)), "source_file": "exports/x/r.csv", "byte_offset": range(len(lines)),
         "exported_at": pd.Timestamp("2020-04-02", tz="UTC"), "line": lines}
    ).to_parquet(os.path.join(folder, "response_lines.parquet"))
    got = {r.state_b: (r.state_a, r.common_days, round(r.jaccard, 6))
           for r in timeline.lockdown_overlap_with_state(spark, folder).collect()}
    assert got == {"Iowa": ("Ohio", 2, round(2 / 5, 6)), "Utah": ("Ohio", 1, round(1 / 4, 6))}
    chosen = {r.state_b for r in timeline.lockdown_overlap_with_state(spark, folder, state="Utah").collect()}
    assert chosen == {"Ohio"}

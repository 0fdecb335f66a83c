"""Phases of steady strictness against every possible split, on short series."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest

from policylens.plans import restrictions
from policylens.schema import MEASURES


def cheapest_split(values: np.ndarray) -> list[int]:
    """The least costly split of all; of equal ones, the one whose last phases start first."""
    n = len(values)
    per_cut = 3 * values.var() * np.log(n)
    costs = {}
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        parts = np.split(values, cuts)
        costs[cuts] = sum(((part - part.mean()) ** 2).sum() for part in parts) + per_cut * len(cuts)
    least = min(costs.values())
    equal = [(0, *cuts) for cuts, cost in costs.items() if cost <= least + 1e-9]
    return list(min(equal, key=lambda starts: starts[::-1]))


@pytest.mark.parametrize("seed", range(12))
def test_phases_match_trying_all_splits(seed):
    rng = np.random.default_rng(seed)
    steps = np.repeat(rng.integers(0, 28, 3), rng.integers(1, 5, 3)).astype(float)
    for values in (steps, steps + rng.integers(0, 3, len(steps))):
        assert restrictions.phase_starts(values) == cheapest_split(values)


def test_a_level_series_is_one_phase():
    assert restrictions.phase_starts(np.full(9, 4.0)) == [0] == restrictions.phase_starts(np.array([1.0]))


def test_phases_cover_each_jurisdictions_known_days(spark, tables_dir):
    phases = restrictions.restriction_phases(spark, tables_dir).collect()
    levels = restrictions.current_levels(spark, tables_dir).collect()
    known = {}
    for row in levels:
        if None not in [row[m] for m in MEASURES]:
            known.setdefault((row.country, row.state), []).append((row.day, sum(row[m] for m in MEASURES)))
    covered = {}
    for row in sorted(phases, key=lambda r: r.start_date):
        own = [value for day, value in known[row.country, row.state] if row.start_date <= day <= row.end_date]
        assert len(own) == row.days and abs(np.mean(own) - row.mean_strictness) < 1e-9
        assert covered.get((row.country, row.state), (datetime.date.min, 0))[0] < row.start_date
        covered[row.country, row.state] = row.end_date, covered.get((row.country, row.state), (None, 0))[1] + row.days
    assert {key: days for key, (_, days) in covered.items()} == {key: len(days) for key, days in known.items()}

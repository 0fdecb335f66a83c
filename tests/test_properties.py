"""Properties on generated lines: counts match a brute-force count and ignore partitioning.

The lines are generated for the test from a small alphabet of field values,
including odd ones (quoted and cased countries, '3.0', empty states, ':' in a state).
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from policylens.operators.policy import filter_cohort, filter_country_lines, parse_policy
from policylens.operators.ranking import count_by_state, top_states

COUNTRIES = ["United States", "united states", '"United States"', "United States Virgin Islands", ""]
STATES = ["Ohio", "Iowa", "", "A:B", "Washington", "Washington DC"]
LEVELS = ["0.00", "3.00", "3.0", "", "NA"]


def make_line(country, state, school, workplace, tail, extra_comma):
    note = "a, b" if extra_comma else "note"
    fields = [country, "CC", state, "SC", "20200101", school, "1", note, workplace] + ["x"] * tail
    return ",".join(fields)


line_strategy = st.builds(
    make_line,
    st.sampled_from(COUNTRIES),
    st.sampled_from(STATES),
    st.sampled_from(LEVELS),
    st.sampled_from(LEVELS),
    st.integers(min_value=0, max_value=20),
    st.booleans(),
)


def brute_force(lines):
    counts = Counter()
    for line in lines:
        f = line.split(",")
        f = f + [""] * (30 - len(f))
        if f[0] == "United States" and f[5] == "0.00" and f[8] == "0.00":
            counts[f[2]] += 1
    return counts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_strategy, min_size=0, max_size=60), st.integers(min_value=1, max_value=5))
def test_counts_match_and_ignore_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    expected = brute_force(lines)
    for frame in (df.coalesce(1), df.repartition(parts)):
        counts = count_by_state(filter_cohort(parse_policy(filter_country_lines(frame)), "control"))
        got = {r.state: r.entries for r in counts.collect()}
        assert got == dict(expected)
        assert sum(got.values()) == sum(expected.values())
        top = [tuple(r) for r in top_states(counts, 3).collect()]
        assert top == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]

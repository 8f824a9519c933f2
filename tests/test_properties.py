"""Property tests of the core operators against brute-force versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgerline.operators.versions import duplicate_profile, latest_version

KEYS = st.sampled_from(["k1", "k2", "k3", None])
STAMPS = st.one_of(st.none(), st.integers(0, 3).map(lambda h: dt.datetime(2025, 1, 1, h)))
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))
ROWS = st.lists(st.tuples(KEYS, STAMPS, VALUES), max_size=25)
SCHEMA = "k string, modifiedDate timestamp_ntz, v string"


def _brute_latest(rows):
    def rank(r):
        # NULL sorts lowest; then the whole row, text by code point.
        return tuple((x is not None, x) for x in (r[1], r[0], r[1], r[2]))
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_version_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in latest_version(df, "k").collect()), key=lambda r: r[0])
    assert got == _brute_latest(rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_duplicate_profile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = tuple(duplicate_profile(df, "k").first())
    distinct = set(rows)
    keys = {r[0] for r in rows if r[0] is not None}
    versioned = {k for k in keys if sum(1 for r in distinct if r[0] == k) > 1}
    assert got == (len(rows), len(distinct), len(keys), len(versioned))

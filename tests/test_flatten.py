"""Flattening landed documents into staging rows, against reference SQL."""

from __future__ import annotations

import pytest

from ledgerline import entrypoints as ep
from ledgerline.plans.sql import load
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

NAMES = [
    "flatten_orders", "unnest_checks", "unnest_selections", "flatten_time_entries",
    "flatten_employees", "employee_job_bridge",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    got = getattr(ep, name)(spark, d)
    want = duck_rows(duck(d), load(name))
    assert_same(spark_rows(got), want)

"""Composite reports equal their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from ledgerflow.operators import reports as RO
from ledgerflow.plans import reports as R
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "cross_chain_report": (R.cross_chain_report, RO.CROSS_CHAIN_REPORT_SQL),
    "daily_chain_report": (R.daily_chain_report, RO.DAILY_CHAIN_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    root = os.path.join(data_dir(), scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root), root, sql)

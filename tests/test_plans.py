"""Plan checks: filters and column pruning reach the Parquet scan, and every window
without partition keys runs over aggregated or limited rows, never over a table."""

from __future__ import annotations

import os

import pytest

from ledgerflow.plans import history as H
from ledgerflow.plans import queries as Q
from tests.conftest import data_dir

BOUNDING = ("HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec", "TakeOrderedAndProjectExec",
            "GlobalLimitExec", "LocalLimitExec", "CollectLimitExec")


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _name(node):
    return node.getClass().getSimpleName()


def _reaches_scan_unbounded(node) -> bool:
    if _name(node) in BOUNDING:
        return False
    if _name(node) == "FileSourceScanExec":
        return True
    return any(_reaches_scan_unbounded(c) for c in _children(node))


def _unpartitioned_windows(node):
    found = []
    if _name(node) == "WindowExec" and node.partitionSpec().isEmpty():
        found.append(node)
    for c in _children(node):
        found.extend(_unpartitioned_windows(c))
    return found


def _plan(df):
    return df._jdf.queryExecution().sparkPlan()


@pytest.mark.parametrize("fn", [Q.status_share, Q.chain_table_previews,
                                H.slot_intervals, H.chain_breaks, H.block_time_consistency,
                                H.activity_moving_average, H.peak_periods])
def test_no_global_window_over_a_table(spark, fn):
    plan = _plan(fn(spark, os.path.join(data_dir(), "sf0.01")))
    for window in _unpartitioned_windows(plan):
        assert not _reaches_scan_unbounded(window), window.toString()


def _scans(node):
    found = [node] if _name(node) == "FileSourceScanExec" else []
    for c in _children(node):
        found.extend(_scans(c))
    return found


def _scan_meta(df, key):
    return [scan.metadata().get(key).get() for scan in _scans(_plan(df))]


def test_filters_and_columns_reach_the_scan(spark):
    root = os.path.join(data_dir(), "sf0.01")
    [pushed] = _scan_meta(Q.filter_blocks(spark, root), "PushedFilters")
    assert "GreaterThan(block_height,800000)" in pushed and "GreaterThan(transaction_count,100)" in pushed
    [schema] = _scan_meta(Q.fee_density(spark, root), "ReadSchema")
    assert schema == "struct<size:bigint,weight:bigint,fee:bigint>"
    [pushed] = _scan_meta(Q.recent_blocks(spark, root), "PushedFilters")
    assert "GreaterThan(timestamp," in pushed

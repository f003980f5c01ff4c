"""Validation and quality reports equal their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from ledgerflow.operators import quality as QO
from ledgerflow.operators import validation as V
from ledgerflow.plans import quality as P
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "validate_bitcoin_blocks": (P.validate_bitcoin_blocks, V.VALIDATE_BITCOIN_BLOCKS_SQL),
    "validate_bitcoin_transactions": (P.validate_bitcoin_transactions, V.VALIDATE_BITCOIN_TRANSACTIONS_SQL),
    "validate_solana_blocks": (P.validate_solana_blocks, V.VALIDATE_SOLANA_BLOCKS_SQL),
    "validate_solana_transactions": (P.validate_solana_transactions, V.VALIDATE_SOLANA_TRANSACTIONS_SQL),
    "validation_summary": (P.validation_summary, QO.VALIDATION_SUMMARY_SQL),
    "issue_frequency": (P.issue_frequency, QO.ISSUE_FREQUENCY_SQL),
    "daily_pass_rate": (P.daily_pass_rate, QO.DAILY_PASS_RATE_SQL),
    "quality_log": (P.quality_log, QO.QUALITY_LOG_SQL),
    "quarantine_invalid": (P.quarantine_invalid, QO.QUARANTINE_INVALID_SQL),
    "freshness_check": (P.freshness_check, V.FRESHNESS_CHECK_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_validation_matches_sql(spark, name, scale):
    root = os.path.join(data_dir(), scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root), root, sql)

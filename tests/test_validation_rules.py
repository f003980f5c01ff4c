"""Each validation rule on both sides of its threshold, with hand-derived messages.

All rows here are made up for the tests; hashes are built from repeated hex digits.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow import tables as T
from ledgerflow.operators import validation as V

NOW = dt.datetime(2024, 2, 1, 0, 0, 0)
H64 = "a" * 64
H64_UPPER = "AbCdEf" + "0" * 58


def _block(**kw):
    row = dict(block_height=800000, block_hash=H64, timestamp=NOW - dt.timedelta(hours=1),
               previous_block_hash=H64, merkle_root=H64, difficulty=5, nonce=1, size=1000, weight=4000,
               transaction_count=10, collected_at=NOW, source="bitcoin")
    row.update(kw)
    return tuple(row[c] for c in T.columns_of(T.BITCOIN_BLOCKS))


def _check_blocks(spark, rows):
    df = spark.createDataFrame(rows, T.SCHEMAS[T.BITCOIN_BLOCKS])
    return V.validate_bitcoin_blocks(df).collect()


def test_clean_block_is_high(spark):
    [r] = _check_blocks(spark, [_block()])
    assert (r.is_valid, r.quality_level, r.quality_score, r.issues, r.warnings, r.completeness) == \
        (True, "high", 1.0, [], [], 1.0)


def test_block_size_and_weight_thresholds(spark):
    rows = _check_blocks(spark, [_block(size=0), _block(size=1), _block(size=4_000_000),
                                 _block(size=4_000_001), _block(weight=4_000_001), _block(weight=-3)])
    assert rows[0].issues == ["Invalid block size: 0"]
    assert rows[1].issues == [] and rows[2].warnings == []
    assert rows[3].warnings == ["Unusually large block size: 4000001 bytes"]
    assert rows[4].warnings == ["Block weight exceeds expected max: 4000001"]
    assert rows[5].issues == ["Invalid block weight: -3"]


def test_block_counts_difficulty_and_height(spark):
    rows = _check_blocks(spark, [_block(transaction_count=0), _block(transaction_count=10_000),
                                 _block(transaction_count=10_001), _block(difficulty=0),
                                 _block(block_height=-1)])
    assert rows[0].warnings == ["Block has no transactions (coinbase missing?): 0"]
    assert rows[1].warnings == []
    assert rows[2].warnings == ["Unusually high transaction count: 10001"]
    assert rows[3].issues == ["Invalid difficulty: 0"]
    assert rows[4].issues == ["Invalid block_height: -1"]


def test_block_time_rules(spark):
    rows = _check_blocks(spark, [
        _block(timestamp=NOW + dt.timedelta(hours=2)),
        _block(timestamp=NOW + dt.timedelta(hours=2, seconds=1)),
        _block(timestamp=NOW - dt.timedelta(hours=8760)),
        _block(timestamp=NOW - dt.timedelta(hours=8760, seconds=1))])
    assert rows[0].issues == [] and rows[0].warnings == []
    assert rows[1].issues == ["Block timestamp is in the future: 2024-02-01 02:00:01"]
    assert rows[2].warnings == []
    assert rows[3].warnings == ["Block is very old: 2023-01-31 23:59:59"]


def test_block_hash_rules(spark):
    rows = _check_blocks(spark, [_block(block_hash=H64_UPPER), _block(block_hash="0x" + "a" * 62),
                                 _block(block_hash="a" * 63), _block(block_hash="a" * 63 + "\n"),
                                 _block(merkle_root="g" * 64)])
    assert rows[0].issues == []
    assert rows[1].issues == ["Invalid block_hash format: 0xaaaaaaaaaaaaaaaaaa..."]
    assert rows[2].issues == ["Invalid block_hash format: aaaaaaaaaaaaaaaaaaaa..."]
    assert rows[3].issues == ["Invalid block_hash format: aaaaaaaaaaaaaaaaaaaa..."]
    assert rows[4].warnings == ["Invalid merkle_root format"] and rows[4].is_valid


def test_null_fields_are_missing_then_defaulted(spark):
    [r] = _check_blocks(spark, [_block(block_height=None, size=None, timestamp=None, block_hash=None)])
    assert r.issues == [
        "Missing required fields: ['block_height', 'block_hash', 'timestamp', 'size']",
        "Invalid block_height: None", "Invalid block size: 0", "Missing timestamp",
        "Invalid block_hash format: ..."]
    assert r.quality_level == "invalid" and r.quality_score == 0.0 and r.completeness == 0.6


def test_score_floor_and_levels(spark):
    [low, invalid] = _check_blocks(spark, [_block(size=0, weight=0), _block(size=0, weight=0, difficulty=0)])
    assert (low.quality_level, low.quality_score) == ("low", 0.6)
    assert (invalid.quality_level, invalid.quality_score) == ("invalid", 0.4)


def _tx(**kw):
    row = dict(tx_hash=H64, block_height=1, block_hash=H64, size=200, weight=800, fee=100, input_count=1,
               output_count=2, timestamp=NOW, collected_at=NOW, source="bitcoin")
    row.update(kw)
    return tuple(row[c] for c in T.columns_of(T.BITCOIN_TRANSACTIONS))


def test_bitcoin_transaction_rules(spark):
    df = spark.createDataFrame([_tx(), _tx(fee=0, input_count=0), _tx(fee=-5), _tx(input_count=-1),
                                _tx(output_count=0), _tx(fee=None), _tx(tx_hash="xyz")],
                               T.SCHEMAS[T.BITCOIN_TRANSACTIONS])
    r = V.validate_bitcoin_transactions(df).collect()
    assert r[0].issues == [] and r[0].warnings == []
    assert r[1].warnings == ["Zero fee (coinbase transaction?)", "No inputs (coinbase transaction)"]
    assert r[1].is_valid and r[1].quality_level == "medium" and r[1].quality_score == 0.9
    assert r[2].issues == ["Negative fee: -5"]
    assert r[3].issues == ["Invalid input/output counts: -1/2"]
    assert r[4].issues == ["Transaction has no outputs"]
    assert r[5].issues == ["Missing fields: ['fee']", "Negative fee: -1"] and r[5].completeness == 0.8
    assert r[6].issues == ["Invalid tx_hash format"]


def _sblock(**kw):
    row = dict(slot=100, block_height=90, block_hash="B" * 44, timestamp=NOW, parent_slot=99,
               previous_block_hash="C" * 44, transaction_count=10, collected_at=NOW, source="solana")
    row.update(kw)
    return tuple(row[c] for c in T.columns_of(T.SOLANA_BLOCKS))


def test_solana_block_rules(spark):
    df = spark.createDataFrame([
        _sblock(), _sblock(block_height=101), _sblock(parent_slot=100), _sblock(parent_slot=89),
        _sblock(parent_slot=88), _sblock(timestamp=NOW + dt.timedelta(seconds=60)),
        _sblock(timestamp=NOW + dt.timedelta(seconds=61)), _sblock(transaction_count=-1),
        _sblock(transaction_count=50_001), _sblock(block_hash="")], T.SCHEMAS[T.SOLANA_BLOCKS])
    r = V.validate_solana_blocks(df).collect()
    assert r[0].issues == [] and r[0].warnings == [] and r[0].skipped_slots == 0
    assert r[1].issues == ["block_height (101) > slot (100)"]
    assert r[2].issues == ["parent_slot (100) >= slot (100)"] and r[2].skipped_slots == -1
    assert r[3].warnings == [] and r[3].skipped_slots == 10
    assert r[4].warnings == ["Many skipped slots: 11"]
    assert r[5].issues == [] and r[5].timestamp_age_seconds == -60
    assert r[6].issues == ["Timestamp in future: 2024-02-01 00:01:01"]
    assert r[7].issues == ["Negative transaction count: -1"]
    assert r[8].warnings == ["Very high transaction count: 50001"]
    assert r[9].issues == [] and r[9].is_valid


def _stx(**kw):
    row = dict(signature="S" * 88, slot=1, block_hash="B" * 44, fee=5000, status="success", timestamp=NOW,
               collected_at=NOW, source="solana")
    row.update(kw)
    return tuple(row[c] for c in T.columns_of(T.SOLANA_TRANSACTIONS))


def test_solana_transaction_rules(spark):
    df = spark.createDataFrame([
        _stx(), _stx(fee=4999), _stx(fee=0), _stx(fee=-1), _stx(status="Success"), _stx(status="failed"),
        _stx(signature="S" * 79), _stx(signature="S" * 80), _stx(signature="S" * 90), _stx(signature="S" * 91),
        _stx(status=None, signature=None)], T.SCHEMAS[T.SOLANA_TRANSACTIONS])
    r = V.validate_solana_transactions(df).collect()
    assert r[0].issues == [] and r[0].warnings == [] and r[0].is_failed == 0.0
    assert r[1].warnings == ["Fee below expected minimum: 4999 lamports"]
    assert r[2].warnings == []
    assert r[3].issues == ["Negative fee: -1"]
    assert r[4].issues == ["Invalid status: Success"]
    assert r[5].is_valid and r[5].is_failed == 1.0
    assert r[6].warnings == ["Unusual signature length: 79"]
    assert r[7].warnings == [] and r[8].warnings == []
    assert r[9].warnings == ["Unusual signature length: 91"]
    assert r[10].issues == ["Missing fields: ['signature', 'status']", "Invalid status: "]
    assert r[10].warnings == ["Unusual signature length: 0"]


def test_check_completeness(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, None, None)], "a long, b string, c string")
    rows = V.check_completeness(df, ["a", "b", "c"]).collect()
    assert [r.missing_fields for r in rows] == [["b"], ["a", "b", "c"]]
    assert [round(r.completeness, 4) for r in rows] == [0.6667, 0.0]

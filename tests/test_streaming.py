"""Collection and streaming jobs: equal to their batch definitions, also across
stops, restarts and a replayed batch."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.plans import collection as C
from ledgerflow.plans import streams as ST
from ledgerflow.streaming import dedupe, ingest, rollup
from tests.conftest import data_dir


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _stage(table_file: str, order_col: str, chunks: int) -> list[str]:
    """Split a table into time-ordered files with increasing modification times."""
    table = pq.read_table(table_file)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    folder = tempfile.mkdtemp(prefix="stage-")
    step = max(1, -(-table.num_rows // chunks))
    paths = []
    for i in range(0, table.num_rows, step):
        path = os.path.join(folder, f"part-{i // step:04d}.parquet")
        pq.write_table(table.slice(i, step), path)
        stamp = 1_700_000_000 + i // step
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _replay_last_batch(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_bitcoin_collection_adds_only_new_heights(spark):
    root = os.path.join(data_dir(), "odd")
    got = C.bitcoin_collection(spark, root)
    base = T.read_table(spark, root, T.BITCOIN_BLOCKS)
    new = N.bitcoin_blocks_from_replies(T.read_table(spark, root, T.BTC_BLOCK_REPLIES)) \
        .join(base.select("block_height").distinct(), "block_height", "left_anti")
    assert _rows(got) == _rows(base.unionByName(new))


def test_solana_collection_adds_only_new_slots(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = C.solana_collection(spark, root)
    base = T.read_table(spark, root, T.SOLANA_TRANSACTIONS)
    slots = T.read_table(spark, root, T.SOLANA_BLOCKS).select("slot").distinct()
    new = N.solana_transactions_from_replies(T.read_table(spark, root, T.SOL_BLOCK_REPLIES)) \
        .join(slots, "slot", "left_anti").drop("tx_index")
    assert _rows(got) == _rows(base.unionByName(new))


def test_ethereum_collection_adds_only_new_blocks(spark):
    root = os.path.join(data_dir(), "odd")
    got = C.ethereum_collection(spark, root)
    base = T.read_table(spark, root, T.ETHEREUM_TRANSACTIONS)
    numbers = base.select("block_number").distinct()
    chosen = N.chosen_ethereum_blocks(T.read_table(spark, root, T.ETH_BLOCK_REPLIES)) \
        .join(numbers, "block_number", "left_anti")
    new = N.ethereum_transactions_for_blocks(chosen)
    assert _rows(got) == _rows(base.unionByName(new))


def test_collection_metrics_one_row_per_cycle(spark):
    root = os.path.join(data_dir(), "sf0.001")
    rows = C.cycle_metrics(spark, root).collect()
    assert sorted(r.source for r in rows) == ["bitcoin", "ethereum", "solana"]
    from ledgerflow.streaming.collector import rejected
    out = C.run_chain(spark, root, "bitcoin")
    want = N.bitcoin_block_rejects(T.read_table(spark, root, T.BTC_BLOCK_REPLIES)).count()
    assert rejected(spark, out).where("log = 'bitcoin_block'").count() == want
    assert all(r.error_count == 0 and r.error_message == "" for r in rows)


def test_session_writes_start_cycle_and_stop_versions(spark):
    root = os.path.join(data_dir(), "sf0.001")
    rows = sorted(C.collection_session(spark, root).collect(), key=lambda r: (r.updated_at, r.total_records, not r.is_running))
    assert rows[0].is_running and rows[0].total_records == 0
    assert not rows[-1].is_running and rows[-1].stopped_at is not None
    totals = [r.total_records for r in rows[1:]]
    assert totals == sorted(totals) and totals[-1] > 0


def test_solana_ingest_survives_restart_and_replay(spark):
    root = os.path.join(data_dir(), "sf0.01")
    files = _stage(T.table_path(root, T.SOL_BLOCK_REPLIES), "requested_at", 4)
    live = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="ingest-")
    ck = os.path.join(out, "_checkpoint")
    for i, f in enumerate(files):
        os.link(f, os.path.join(live, os.path.basename(f)))
        os.utime(os.path.join(live, os.path.basename(f)), (1_700_000_000 + i, 1_700_000_000 + i))
        q = ingest.start_solana_ingest(spark, live, out, ck, max_files_per_trigger=1)
        q.awaitTermination()
        q.stop()
        assert q.exception() is None
        if i == 1:
            _replay_last_batch(ck)
    got = ingest.ingested_transactions(spark, out)
    want = N.solana_transactions_from_replies(T.read_table(spark, root, T.SOL_BLOCK_REPLIES))
    assert _rows(got) == _rows(want)


def _dedupe(spark, root):
    files = _stage(T.table_path(root, T.ETHEREUM_TRANSACTIONS), "collected_at", 3)
    out = tempfile.mkdtemp(prefix="dedupe-")
    q = dedupe.start_dedupe(spark, os.path.dirname(files[0]), out, os.path.join(out, "_ck"),
                            max_files_per_trigger=1)
    q.awaitTermination()
    q.stop()
    return dedupe.deduped(spark, out), T.read_table(spark, root, T.ETHEREUM_TRANSACTIONS)


def test_dedupe_stream_keeps_first_copy(spark):
    got, src = _dedupe(spark, os.path.join(data_dir(), "sf0.01"))
    first = src.groupBy("tx_hash").agg(F.min("collected_at").alias("collected_at"))
    want = src.join(first, ["tx_hash", "collected_at"]).select(*src.columns).dropDuplicates()
    assert _rows(got) == _rows(want)
    assert got.count() == src.select("tx_hash").distinct().count()


def test_dedupe_stream_drops_copies_of_any_age(spark):
    """Copies come 1, 4 and 400 days late (made up for the test), one file a batch, with a restart after each and a replay."""
    first = T.read_table(spark, os.path.join(data_dir(), "sf0.001"), T.ETHEREUM_TRANSACTIONS).dropDuplicates(["tx_hash"]).limit(3000)
    folder, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="dedupe-")
    checkpoint = os.path.join(out, "_ck")
    few = F.pmod(F.xxhash64("tx_hash"), F.lit(50)) == 0
    late = [first.where(few if days == 4 else F.lit(True)).withColumn("collected_at", F.col("collected_at") + F.expr(f"interval {days} days"))
            for days in (1, 4, 400)]
    new = first.where(few).withColumn("tx_hash", F.upper("tx_hash"))
    for batch in [first, *late, new]:
        batch.coalesce(1).write.mode("append").parquet(folder)
        dedupe.start_dedupe(spark, folder, out, checkpoint).awaitTermination()
    _replay_last_batch(checkpoint)
    dedupe.start_dedupe(spark, folder, out, checkpoint).awaitTermination()
    assert _rows(dedupe.deduped(spark, out)) == _rows(first.unionByName(new), T.columns_of(T.ETHEREUM_TRANSACTIONS))


def test_hourly_rollup_equals_batch_grouping_after_restart(spark):
    root = os.path.join(data_dir(), "odd")
    bfiles = _stage(T.table_path(root, T.BITCOIN_BLOCKS), "collected_at", 2)
    sfiles = _stage(T.table_path(root, T.SOLANA_BLOCKS), "collected_at", 3)
    out = tempfile.mkdtemp(prefix="rollup-")
    paths = {"bitcoin": os.path.dirname(bfiles[0]), "solana": os.path.dirname(sfiles[0])}
    for _ in range(2):
        q = rollup.start_rollup(spark, paths, out, os.path.join(out, "_ck"), max_files_per_trigger=1)
        q.awaitTermination()
        q.stop()
        assert q.exception() is None
    got = rollup.current_rollup(spark, out)
    bb, sb = T.read_table(spark, root, T.BITCOIN_BLOCKS), T.read_table(spark, root, T.SOLANA_BLOCKS)
    want = (bb.select(F.lit("bitcoin").alias("chain"), "timestamp", "transaction_count")
            .unionByName(sb.select(F.lit("solana").alias("chain"), "timestamp", "transaction_count"))
            .groupBy("chain", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("blocks"), F.sum("transaction_count").alias("transactions")))
    assert _rows(got) == _rows(want)


def test_stream_plans_run_whole_tables(spark):
    root = os.path.join(data_dir(), "sf0.001")
    assert ST.solana_stream_ingest(spark, root).count() == \
        N.solana_transactions_from_replies(T.read_table(spark, root, T.SOL_BLOCK_REPLIES)).count()


def test_session_tracker_limits_and_misuse(spark):
    import datetime as dt

    import pytest

    from ledgerflow.session import scratch_path
    from ledgerflow.streaming.session import LimitReached, SessionTracker, state_log

    times = iter([dt.datetime(2024, 2, 1, 0, 0, s) for s in range(0, 50)])
    now = {"t": dt.datetime(2024, 2, 1)}

    def clock():
        now["t"] = next(times)
        return now["t"]

    out = scratch_path(spark, "tracker")
    tracker = SessionTracker(spark, out, base_records=10, base_bytes=0, clock=clock, max_minutes=10, max_gb=5)
    with pytest.raises(RuntimeError):
        tracker.stop()
    tracker.start()
    with pytest.raises(RuntimeError):
        tracker.start()
    tracker.check_limits()
    tracker.cycle_done(5, 5 * 1024 ** 3)
    with pytest.raises(LimitReached, match=r"Data size limit exceeded \(5\.0 GB\)"):
        tracker.check_limits()
    tracker.stop()
    rows = sorted(state_log(spark, out).collect(), key=lambda r: r.updated_at)
    assert [r.is_running for r in rows] == [True, True, False]
    assert [r.total_records for r in rows] == [0, 15, 15]

    late = SessionTracker(spark, scratch_path(spark, "tracker"), clock=lambda: dt.datetime(2024, 2, 1, 0, 10, 1))
    late.start()
    late.started_at = dt.datetime(2024, 2, 1)
    with pytest.raises(LimitReached, match=r"Time limit exceeded \(10 minutes\)"):
        late.check_limits()


def test_failing_chain_leaves_others_running_and_logs_its_cycle(spark):
    from ledgerflow.session import scratch_path
    from ledgerflow.sources import store
    from ledgerflow.streaming import collector as CC
    from ledgerflow.streaming.session import SessionTracker, run_session

    class Broken(CC.SolanaCycle):
        source = "ethereum"

        def process(self, batch, key):
            raise ValueError("node returned garbage")

    root = os.path.join(data_dir(), "sf0.001")
    out = scratch_path(spark, "mixed")
    empty = spark.createDataFrame([], T.SCHEMAS[T.SOLANA_BLOCKS])
    cycles = {
        "solana": (CC.SolanaCycle(out, empty), T.table_path(root, T.SOL_BLOCK_REPLIES), T.SCHEMAS[T.SOL_BLOCK_REPLIES]),
        "ethereum": (Broken(out, empty), T.table_path(root, T.SOL_BLOCK_REPLIES), T.SCHEMAS[T.SOL_BLOCK_REPLIES]),
    }
    outcome = run_session(spark, cycles, out, SessionTracker(spark, out))
    assert outcome["solana"] is None and "node returned garbage" in outcome["ethereum"]
    metrics = {r.source: r for r in store.read(spark, out, T.COLLECTION_METRICS).collect()}
    assert metrics["solana"].error_count == 0 and metrics["solana"].records_collected > 0
    assert metrics["ethereum"].error_count == 1 and "ValueError" in metrics["ethereum"].error_message
    landed = store.read(spark, out, T.SOLANA_BLOCKS).count()
    assert landed == N.solana_blocks_from_replies(T.read_table(spark, root, T.SOL_BLOCK_REPLIES)).count()


def test_bitcoin_cycles_survive_restart_and_replay(spark):
    from ledgerflow.streaming import collector as CC

    root = os.path.join(data_dir(), "sf0.1")
    files = _stage(T.table_path(root, T.BTC_BLOCK_REPLIES), "requested_at", 3)
    live = tempfile.mkdtemp(prefix="btc-arrivals-")
    out = tempfile.mkdtemp(prefix="btc-cycles-")
    ck = os.path.join(out, "_checkpoint")
    base = T.read_table(spark, root, T.BITCOIN_BLOCKS).where(F.lit(False))
    cycle = CC.BitcoinCycle(out, T.read_table(spark, root, T.BTC_TX_REPLIES), base)
    for i, f in enumerate(files):
        target = os.path.join(live, os.path.basename(f))
        os.link(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        q = CC.start_cycles(spark, cycle, live, T.SCHEMAS[T.BTC_BLOCK_REPLIES], ck, max_files_per_trigger=1)
        q.awaitTermination()
        q.stop()
        assert q.exception() is None
        if i == 1:
            _replay_last_batch(ck)
    blocks = spark.read.parquet(os.path.join(out, T.BITCOIN_BLOCKS)).drop("ym", "batch")
    want = N.bitcoin_blocks_from_replies(T.read_table(spark, root, T.BTC_BLOCK_REPLIES))
    assert _rows(blocks, T.columns_of(T.BITCOIN_BLOCKS)) == _rows(want, T.columns_of(T.BITCOIN_BLOCKS))
    txs = spark.read.parquet(os.path.join(out, T.BITCOIN_TRANSACTIONS)).drop("ym", "batch")
    want_txs = N.bitcoin_transactions_from_replies(T.read_table(spark, root, T.BTC_BLOCK_REPLIES),
                                                   T.read_table(spark, root, T.BTC_TX_REPLIES)).drop("tx_index")
    assert _rows(txs, T.columns_of(T.BITCOIN_TRANSACTIONS)) == _rows(want_txs, T.columns_of(T.BITCOIN_TRANSACTIONS))

"""Streaming jobs over the tables of a table root, each run to completion.

The tables are read as file streams; the jobs keep their output and
checkpoints in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow import tables as T
from ledgerflow.session import scratch_path
from ledgerflow.streaming import dedupe, ingest, rollup


def _await(q) -> None:
    q.awaitTermination()
    q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def solana_stream_ingest(spark, root) -> DataFrame:
    out = scratch_path(spark, "solana-ingest")
    _await(ingest.start_solana_ingest(spark, T.table_path(root, T.SOL_BLOCK_REPLIES), out, f"{out}/_checkpoint"))
    return ingest.ingested_transactions(spark, out)


def dedupe_stream(spark, root) -> DataFrame:
    out = scratch_path(spark, "dedupe")
    _await(dedupe.start_dedupe(spark, T.table_path(root, T.ETHEREUM_TRANSACTIONS), out, f"{out}/_checkpoint"))
    return dedupe.deduped(spark, out)


def hourly_rollup_stream(spark, root) -> DataFrame:
    out = scratch_path(spark, "rollup")
    paths = {"bitcoin": T.table_path(root, T.BITCOIN_BLOCKS), "solana": T.table_path(root, T.SOLANA_BLOCKS)}
    _await(rollup.start_rollup(spark, paths, out, f"{out}/_checkpoint"))
    return rollup.current_rollup(spark, out)

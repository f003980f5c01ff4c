"""Checkpointed Solana ingest: getBlock replies in arrival order to transaction rows, each once.

The slots already taken are kept in their own table (a block can yield no
transaction rows), and each batch only takes slots not in it. Error replies
(skipped or unavailable slots) yield nothing and never hold back later slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.session import checkpoint_root
from ledgerflow.sources import store

TAKEN = "solana_taken_slots"
TRANSACTIONS = "solana_stream_transactions"
TAKEN_SCHEMA = "slot long, timestamp timestamp, collected_at timestamp"
ROW_SCHEMA = ("slot long, tx_index int, signature string, block_hash string, fee long, status string, "
              "timestamp timestamp, collected_at timestamp, source string")
store.SORT_KEYS.setdefault(TAKEN, ["timestamp", "slot"])
store.SORT_KEYS.setdefault(TRANSACTIONS, ["timestamp", "slot", "tx_index"])


class SolanaIngest:
    """``foreachBatch`` handler writing the capped transactions of newly taken slots."""

    def __init__(self, out: str, cap: int = N.SOLANA_TX_CAP):
        self.out, self.cap = out, cap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = N.chosen_solana_blocks(batch, self.cap).persist()
        lo, hi = candidates.agg(F.min("slot"), F.max("slot")).first()
        key = store.batch_key(batch_id)
        taken = (store.read_or_empty(spark, self.out, TAKEN, TAKEN_SCHEMA, except_batch=key).select("slot")
                 .where(F.col("slot").between(lo, hi)))
        # Fixed before the writes: writing the taken slots re-reads that path in dependent plans.
        checkpoint_root(spark)
        chosen = candidates.join(taken, "slot", "left_anti").checkpoint()
        rows = N.solana_transaction_rows(N.capped_solana_elements(chosen))
        store.write_batch(rows, self.out, TRANSACTIONS, key)
        store.write_batch(chosen.select("slot", "timestamp", "collected_at"), self.out, TAKEN, key)
        candidates.unpersist()


def start_solana_ingest(spark: SparkSession, replies_path: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the checkpointed ingest stream over a folder (or file) of getBlock replies."""
    reader = spark.readStream.schema(T.SCHEMAS[T.SOL_BLOCK_REPLIES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(store.stream_path(replies_path)).writeStream
              .foreachBatch(SolanaIngest(out)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def ingested_transactions(spark: SparkSession, out: str) -> DataFrame:
    """Transaction rows ingested so far, one per (slot, tx_index)."""
    return store.read_or_empty(spark, out, TRANSACTIONS, ROW_SCHEMA).select(*[
        c.split(" ")[0] for c in ROW_SCHEMA.split(", ")])

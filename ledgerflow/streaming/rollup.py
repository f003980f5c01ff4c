"""Hourly block and transaction counts per chain, kept current as landed blocks arrive.

A stateful streaming aggregation (no watermark, so no late row is ever
dropped; its state is one row per chain and hour) runs in update mode. Each
batch appends the groups it changed to an updates table keyed by batch id; the
current rollup is the latest update of each (chain, hour). The state store and
the batch-keyed writes are both checkpointed, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.sources import store

UPDATES = "hourly_rollup_updates"
UPDATE_SCHEMA = "chain string, hour timestamp, blocks long, transactions long"
store.SORT_KEYS.setdefault(UPDATES, ["hour", "chain"])
store.TIME_COLUMN.setdefault(UPDATES, "hour")


def hourly_counts_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """Streaming blocks and summed transactions per chain and UTC hour."""
    parts = [df.select(F.lit(chain).alias("chain"), F.date_trunc("hour", "timestamp").alias("hour"),
                       "transaction_count") for chain, df in streams.items()]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return (unioned.groupBy("chain", "hour")
            .agg(F.count(F.lit(1)).alias("blocks"), F.sum("transaction_count").alias("transactions")))


def start_rollup(spark: SparkSession, block_paths: dict[str, str], out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start the rollup stream over the chains' landed block folders (or files)."""
    streams = {}
    for chain, path in block_paths.items():
        table = T.BITCOIN_BLOCKS if chain == "bitcoin" else T.SOLANA_BLOCKS
        reader = spark.readStream.schema(T.SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams[chain] = reader.parquet(store.stream_path(path))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, out, UPDATES, store.batch_key(batch_id))

    return (hourly_counts_stream(streams).writeStream.outputMode("update")
            .foreachBatch(write_updates).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The latest update of every (chain, hour): the rollup as of the last batch."""
    loc = store.table_location(out, UPDATES)
    if not store.exists(spark, loc):
        return spark.createDataFrame([], UPDATE_SCHEMA)
    updates = spark.read.parquet(loc)
    best = (updates.groupBy("chain", "hour")
            .agg(F.max_by(F.struct("blocks", "transactions"), F.col("batch")).alias("_v")))
    return best.select("chain", "hour", F.col("_v.blocks").cast("long").alias("blocks"),
                       F.col("_v.transactions").cast("long").alias("transactions"))

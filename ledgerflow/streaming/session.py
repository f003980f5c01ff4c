"""Bounded collection sessions with an append-only state log.

A session appends a state version when it starts, after every cycle (all-time
totals of records and bytes) and when it stops (totals carried forward). The
enabled chains run together, one streaming query and checkpoint each, so one
failing chain leaves the others running. Before each cycle the time and size
limits are checked; when one is exceeded the cycle raises before writing, the
streams stop, and the unprocessed batch is replayed by the next session.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import tables as T
from ledgerflow.sources import store
from ledgerflow.streaming.collector import ChainCycle, utc_now

STATE_TABLE = T.COLLECTION_STATE


class LimitReached(RuntimeError):
    """Raised inside a cycle to stop a session at its time or size limit."""


class SessionTracker:
    """Keeps a session's running totals and appends state versions."""

    def __init__(self, spark: SparkSession, store_path: str, base_records: int = 0, base_bytes: int = 0,
                 state_id: int = 1, clock: Callable[[], dt.datetime] = utc_now,
                 max_minutes: float = 10, max_gb: float = 5):
        self.spark, self.store, self.id, self.clock = spark, store_path, state_id, clock
        self.records, self.bytes = base_records, base_bytes
        # As in the start row, the size counts from the first finished cycle on.
        self.reported_bytes = 0
        self.max_minutes, self.max_gb = max_minutes, max_gb
        self.started_at: dt.datetime | None = None
        self.running = False
        self.stop_reason: str | None = None
        self._lock = threading.Lock()

    def _append(self, running: bool, stopped_at, records: int, size: int) -> None:
        row = [(self.id, running, self.started_at, stopped_at, records, size, self.clock())]
        (self.spark.createDataFrame(row, T.SCHEMAS[STATE_TABLE]).coalesce(1)
         .write.mode("append").options(**store.WRITE_OPTIONS)
         .parquet(store.table_location(self.store, STATE_TABLE)))

    def start(self) -> None:
        with self._lock:
            if self.running:
                raise RuntimeError("the session is already running")
            self.started_at, self.running = self.clock(), True
            self._append(True, None, 0, 0)

    def check_limits(self) -> None:
        """Time first, then size; raises LimitReached with the reason."""
        with self._lock:
            if not self.running:
                raise RuntimeError("the session is not running")
            elapsed_min = (self.clock() - self.started_at).total_seconds() / 60
            if elapsed_min > self.max_minutes:
                self.stop_reason = f"Time limit exceeded ({self.max_minutes} minutes)"
            elif self.reported_bytes / 1024 ** 3 >= self.max_gb:
                self.stop_reason = f"Data size limit exceeded ({float(self.max_gb)} GB)"
            if self.stop_reason:
                raise LimitReached(self.stop_reason)

    def cycle_done(self, records: int, size: int) -> None:
        with self._lock:
            self.records += records
            self.bytes += size
            self.reported_bytes = self.bytes
            self._append(True, None, self.records, self.bytes)

    def stop(self) -> None:
        with self._lock:
            if not self.running:
                raise RuntimeError("the session is not running")
            self.running = False
            self._append(False, self.clock(), self.records, self.bytes)


def landed_totals(spark: SparkSession, tables: dict[str, DataFrame], paths: list[str]) -> tuple[int, int]:
    """All-time records of the landed tables and the bytes of their files."""
    from ledgerflow.operators.aggregates import total_records
    records = total_records(tables).first()[0]
    jvm = spark._jvm
    size = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            size += fs.getContentSummary(path).getLength()
    return int(records), int(size)


def run_session(spark: SparkSession, cycles: dict[str, tuple[ChainCycle, str, str]], store_path: str,
                tracker: SessionTracker, available_now: bool = True,
                max_files_per_trigger: int | None = None) -> dict[str, str | None]:
    """Run the chains' cycles together until their input is consumed or a limit is hit.

    ``cycles`` maps a chain to (cycle handler, replies path, replies schema).
    Returns each chain's outcome: None when it finished, else the error text.
    """
    from ledgerflow.streaming.collector import start_cycles
    tracker.start()
    queries = {}
    for chain, (cycle, path, schema) in cycles.items():
        cycle.before_cycle = tracker.check_limits
        cycle.after_cycle = tracker.cycle_done
        queries[chain] = start_cycles(spark, cycle, path, schema, f"{store_path}/_checkpoints/{chain}",
                                      available_now, max_files_per_trigger)
    outcome: dict[str, str | None] = {}
    for chain, q in queries.items():
        try:
            q.awaitTermination()
            q.stop()
            outcome[chain] = None
        except Exception as exc:  # one chain failing leaves the others running
            outcome[chain] = str(exc)
            if tracker.stop_reason:
                for other in queries.values():
                    other.stop()
    tracker.stop()
    return outcome


def state_log(spark: SparkSession, store_path: str) -> DataFrame:
    """Every state version a session store holds."""
    return spark.read.parquet(store.table_location(store_path, STATE_TABLE))



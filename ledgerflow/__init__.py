"""ledgerflow: Spark jobs that ingest, validate and analyse blockchain data.

Raw Bitcoin, Solana and Ethereum replies become typed block and transaction
tables; every record is scored against data-quality rules; the landed tables
are stored as month-partitioned Parquet; and DataFrame operators report fees,
throughput, success rates, storage use and collector health.

Every operator is a plain function from DataFrames to a DataFrame, so batch
jobs and Structured Streaming share the same transformations.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers on executors
    (footer reads, fetches) run them without the package being installed there."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()

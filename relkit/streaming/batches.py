"""What streams write and keep: a folder for each batch, and state on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# State in RocksDB, of which each batch saves only the changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch to a folder of its own, which a replay of the batch overwrites."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id:09d}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with no columns but their own."""
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state in RocksDB, so it may outgrow the memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""The ping table as a stream of its files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from telemetrix.schema import PING_SCHEMA

#: Bytes of files that one micro-batch takes. Each batch has fixed costs: it commits the
#: state of every partition. So their number must follow the size of the feed, not its files.
BATCH_BYTES = 1 << 30

#: State in RocksDB: the ids of all pings so far don't fit an executor's heap.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; one that goes on keeps the store it began with."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ping_files(spark: SparkSession, table_path: str, batch_bytes: int) -> DataFrame:
    """Rows of a Parquet table, a folder of part files or a single file, as its files arrive."""
    folder, name = table_path.rstrip("/").rsplit("/", 1)
    # A streaming source reads folders. The pattern, with the last letter as a set
    # of one, matches the table alone in its parent folder, and with it the files
    # inside if it is a folder itself.
    return (spark.readStream.schema(PING_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{folder}/{name[:-1]}[{name[-1]}]"))

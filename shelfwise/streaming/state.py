"""Where stateful streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, so it may outgrow their memory.

    A stream takes its settings over when it starts; the session's own are put back.
    """
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)

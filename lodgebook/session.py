"""Helpers for building a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("lodgebook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def open_writers(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Temporarily allow concurrent writers for `num_partitions` output partitions, avoiding a sort on write."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    if int(previous_value) > num_partitions:
        yield
        return
    spark.conf.set(conf_key, num_partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle.

    Waits for all of them and returns their results in order, or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

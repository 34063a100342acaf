"""Spark session setup, recommended configuration and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# None of these settings affect query results.
RECOMMENDED_CONFIG = {
    # Report file names include the current date in the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Rows for a hot variant compress 10x, so Spark's 256 MB default would not split partitions that take minutes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Also split skewed keys in the annotation sources, whose joins share one shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and separate operators outperform interpreted whole-stage code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Deduplicating streaming alerts requires unbounded state, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "genosieve") -> SparkSession:
    """Get or create a session, applying recommended defaults without overriding `spark-submit` or cluster config."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in RECOMMENDED_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    Each step can use executors that the others leave idle. If a step fails, its exception is raised after all
    steps finish. Jobs inherit the caller's job group, so cancelling the group also cancels them.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

"""Working tables and checkpoints. They lie below `spark.checkpoint.dir`, so they outlive any executor."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from genosieve.errors import SettingsError
from genosieve.session import get_shuffle_partitions
from genosieve.storage.locations import Location, escape_glob

# Shuffle partitions per output file for narrow tables (a few numeric columns).
PARTITIONS_PER_NARROW_FILE = 32

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> Location:
    """Return the directory shared by all nodes. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return Location(spark, configured_dir or sc.getCheckpointDir())


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="genosieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_path(spark: SparkSession, path: str | None, name: str) -> str:
    """Return `path` if provided; otherwise generate and log a new path under the shared root."""
    if not path:
        path = f"{get_shared_root(spark).new_folder('output').path}/{name}"
        log.info("no output path was given; writing to %s", path)
    return str(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Materialize `df` as an intermediate table, kept until its `working_folder` or, by default, the application exits.

    Downstream steps get column pruning and accurate size statistics, which Spark uses to plan broadcast joins.
    """
    if work_dir is None:
        temp_dir = get_shared_root(df.sparkSession).new_folder("work")
        temp_dir.remove_at_exit()
        work_dir = temp_dir.path
    return write_table(df, f"{work_dir}/{uuid.uuid4().hex}")


def reduce_output_partitions(df: DataFrame) -> DataFrame:
    """Repartition a narrow DataFrame to avoid writing small files, as shuffle partitions are sized for full records."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    cores = min(spark.sparkContext.defaultParallelism, num_partitions)
    return (
        df.repartition(max(num_partitions // PARTITIONS_PER_NARROW_FILE, cores))
        if num_partitions > cores
        else df
    )


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared directory and delete it on exit, so long-running jobs do not accumulate intermediate tables."""
    work_dir = get_shared_root(spark).new_folder("work")
    try:
        yield work_dir.path
    finally:
        work_dir.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Cheaper than `materialize` for narrow DataFrames in a loop.

    Spark manages the checkpoint files and cleans up unused ones only if the session was started with
    `spark.cleaner.referenceTracking.cleanCheckpoints`.
    """
    get_shared_root(df.sparkSession)
    return df.checkpoint()

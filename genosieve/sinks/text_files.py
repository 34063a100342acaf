"""Write many named, sorted text files in parallel, each as a single file regardless of size.

Line ranges are sorted and compressed across many tasks. Concatenated gzip members form a valid gzip file, so the task
that writes a file only copies finished chunks. All files are staged in a hidden directory and renamed at the end.

On a mounted file system, tasks write and rename directly, because Hadoop may spawn a process for each file and
directory it creates there. Other storage is accessed through Spark's writer, using the session's file systems.
"""

import gzip
import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1

from genosieve.session import get_shuffle_partitions
from genosieve.storage.locations import Location, OwnFolder

GZIP_LEVEL = 4
# Spark's text writer appends a separator to every row. For gzip chunks, use an empty gzip member, which adds no text.
GZIP_SEPARATOR = {
    "lineSep": gzip.compress(b"", mtime=0).decode("latin-1"),
    "encoding": "ISO-8859-1",
}
MAX_CONCURRENT_RENAMES = 8


def write_text_files(
    lines: DataFrame,
    file_names: DataFrame,
    sort_columns: Sequence[str],
    output_dir: str,
    compressed: bool = True,
    line: Column | None = None,
) -> None:
    """Write each `line` to the file `name` under `output_dir`, ordered by `sort_columns` with nulls first.

    `file_names` must contain each `name` in `lines` exactly once. Sorting scans `lines` twice, so materialize it first.
    A `line` expression is evaluated only once, after sorting. No file is committed until all have been written.
    """
    line_expr = col("line") if line is None else line
    sorted_df = lines.orderBy("name", *sort_columns).select(
        "name", line_expr.cast("binary").alias("line")
    )
    chunks = sorted_df.mapInArrow(
        partial(_build_file_chunks, compressed),
        "name string, task int, piece int, content binary",
    )
    # File creation has a fixed cost regardless of size, so these partitions must not be coalesced by byte size.
    per_file = chunks.withColumn("file", sha1("name")).repartition(
        get_shuffle_partitions(lines.sparkSession), "file"
    )
    contents = per_file.sortWithinPartitions("file", "task", "piece").select(
        "file", "content"
    )
    files = file_names.select("name", sha1("name").alias("key"))

    staging_dir = Location(lines.sparkSession, output_dir).new_folder(".drafts")
    try:
        if mounted_path := staging_dir.mounted_path():
            _write_to_mount(contents, files, compressed, mounted_path)
        else:
            _write_to_store(contents, files, compressed, staging_dir, output_dir)
    finally:
        staging_dir.remove()


def _write_to_store(
    contents: DataFrame,
    files: DataFrame,
    compressed: bool,
    drafts: OwnFolder,
    output_dir: str,
) -> None:
    def commit_file(file: Row) -> None:
        drafts.move_file(f"file={file.key}/part-*", f"{output_dir}/{file.name}")

    writer = (
        contents.withColumn("content", col("content").cast("string"))
        .write.partitionBy("file")
        .mode("append")
    )
    writer.options(maxRecordsPerFile=0, **(GZIP_SEPARATOR if compressed else {})).text(
        drafts.path, "none"
    )
    pending_files = files.toLocalIterator(prefetchPartitions=True)
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        while batch := list(islice(pending_files, 100 * MAX_CONCURRENT_RENAMES)):
            list(pool.map(commit_file, batch))


def _write_to_mount(
    contents: DataFrame, files: DataFrame, compressed: bool, drafts: str
) -> None:
    contents.foreachPartition(
        partial(_write_staging_files, drafts, b"" if compressed else b"\n")
    )
    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "key"
    )
    conflict = (
        repartitioned.mapInArrow(partial(_commit_staging_files, drafts), "name string")
        .agg(F.min("name"))
        .first()[0]
    )
    if conflict is not None:
        raise FileExistsError(
            f"could not move a file of {drafts} to {Path(drafts).parent}/{conflict}"
        )


def _write_staging_files(drafts: str, separator: bytes, pieces: Iterator[Row]) -> None:
    """Concatenate chunks into one staging file per key. Files are renamed only when complete, so retries are safe."""
    attempt_dir = _to_utf8_path(f"{drafts}/attempt-{TaskContext.get().taskAttemptId()}")
    attempt_dir.mkdir()
    for key, file_chunks in groupby(pieces, itemgetter(0)):
        with (attempt_dir / key).open("wb") as staging_file:
            staging_file.writelines(content + separator for _, content in file_chunks)
        (attempt_dir / key).replace(attempt_dir.parent / key)


def _commit_staging_files(
    drafts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staging files to their final paths in the parent directory. Yield names that clash with existing files."""
    for batch in batches:
        conflicts = []
        for name, key in zip(batch["name"].to_pylist(), batch["key"].to_pylist()):
            source = _to_utf8_path(f"{drafts}/{key}")
            target = _to_utf8_path(f"{os.path.dirname(drafts)}/{name}")
            if not target.exists():
                target.parent.mkdir(parents=True, exist_ok=True)
                source.rename(target)
            elif source.exists():
                # A missing staging file is not a conflict: an earlier attempt of this task already moved it.
                conflicts.append(name)
        yield pa.record_batch({"name": pa.array(conflicts, pa.string())})


def _to_utf8_path(path: str) -> Path:
    """Return a path that is UTF-8 encoded on disk, regardless of the worker's locale."""
    return Path(os.fsdecode(path.encode()))


def _build_file_chunks(
    compressed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted lines into one chunk per file and batch. For plain text, the writer adds the final newline."""
    partition_id = TaskContext.get().partitionId()
    batch_counter = count()
    for batch in batches:
        name_runs = pc.run_end_encode(batch["name"])
        offsets = pa.array([0, *name_runs.run_ends.to_pylist()], pa.int32())
        contents = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.binary())), b"\n"
        )
        if compressed:
            contents = [
                gzip.compress(text + b"\n", GZIP_LEVEL, mtime=0)
                for text in contents.to_pylist()
            ]
        sort_keys = {
            "task": [partition_id] * len(contents),
            "piece": [next(batch_counter)] * len(contents),
        }
        columns = {
            name: pa.array(values, pa.int32()) for name, values in sort_keys.items()
        }
        yield pa.record_batch(
            {"name": name_runs.values, **columns, "content": contents}
        )

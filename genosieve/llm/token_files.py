"""Store a corpus as a single stream of token ids, ordered by `doc_id`, in patched frame-of-reference blocks.

    <path>/segments/   one row per segment of whole documents: its `part`, `start` offset in that part, `n_tokens`,
                       the documents' `doc_ids` and `lengths`, and their token ids as `blocks` (see `patched_blocks`)
    <path>/parts/      one row per range partition written by a task: its `part`, `start` in the stream and `n_tokens`

Parquet is only a container format. It lets Spark's writers target any storage available to the session and keeps task
retries from producing duplicates. `parts` is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from genosieve.llm import patched_blocks
from genosieve.llm.arrays import (
    lengths_to_offsets,
    pack,
    chunk_by_size,
    slice_text_batches,
)
from genosieve.llm.frames import select_texts_with_id
from genosieve.llm.tokens import DocumentEncoder
from genosieve.storage.locations import escape_glob

SEGMENT_TOKENS = 1 << 16
ROW_GROUP_BYTES = 16 << 20
SEGMENT_SCHEMA = "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks binary"
PART_SCHEMA = "part long, start long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    percentile: float = patched_blocks.PERCENTILE,
) -> None:
    """Tokenize every `text` and write the token ids in ascending `doc_id` order. Fails if the store already exists.

    A null text is treated as empty and yields only the end id. Rows with a null `doc_id` are skipped. Rows that share
    a `doc_id` are all written, ordered by text. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    sorted_docs = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = sorted_docs.mapInArrow(
        partial(_encode_partition, encoder=encoder, percentile=percentile),
        SEGMENT_SCHEMA,
    )
    segments.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        f"{path}/segments"
    )

    # This collects only one row per write task.
    totals = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("part")
    )
    parts = totals.append_column(
        "start", pa.array(lengths_to_offsets(totals["n_tokens"].to_numpy())[:-1])
    )
    spark.createDataFrame(parts).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, first: int = 0, end: int | None = None
) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids`.

    Token ids are unsigned little-endian 32-bit integers. If `first` or `end` is given, only documents that start in
    the stream range [`first`, `end`) are returned, and only their blocks are decoded.
    """
    end = np.iinfo(np.int64).max if end is None else end
    parts = spark.read.schema(PART_SCHEMA).parquet(escape_glob(f"{path}/parts"))
    with_part_start = _read_segments(spark, path).join(
        broadcast(parts.selectExpr("part", "start AS part_start")), "part"
    )
    segments = with_part_start.withColumn("start", col("part_start") + col("start"))
    overlapping = segments.filter(
        (col("start") < end) & (col("start") + col("n_tokens") > first)
    )
    return overlapping.select("start", "doc_ids", "lengths", "blocks").mapInArrow(
        partial(_decode_segments, first=first, end=end),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(escape_glob(f"{path}/segments"))


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, percentile: float
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in slice_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets)
        boundaries = np.array(
            [0, *(end for _, end in chunk_by_size(lengths, SEGMENT_TOKENS))], np.int32
        )
        encoded = [
            patched_blocks.encode(segment, percentile)
            for segment in np.split(token_ids, offsets[boundaries[1:-1]])
        ]
        yield pa.record_batch(
            {
                "part": np.full(len(encoded), partition_id),
                "start": tokens_written + offsets[boundaries[:-1]],
                "n_tokens": np.diff(offsets[boundaries]),
                "doc_ids": pa.ListArray.from_arrays(boundaries, batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays(boundaries, lengths),
                "blocks": encoded,
            }
        )
        tokens_written += len(token_ids)


def _decode_segments(
    batches: Iterator[pa.RecordBatch], first: int, end: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            doc_starts = start.as_py() + offsets[:-1]
            low, high = np.searchsorted(doc_starts, [first, end])
            token_ids = patched_blocks.decode(
                blocks.as_py(), offsets[low], offsets[high]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values[low:high],
                    "start": doc_starts[low:high],
                    "n_tokens": lengths.values[low:high],
                    "token_ids": pack(
                        token_ids, offsets[low : high + 1] - offsets[low]
                    ),
                }
            )

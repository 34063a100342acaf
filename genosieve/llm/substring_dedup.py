"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

1. Each task hashes every window. Windows that also occur in an earlier document of the same batch are marked as
   duplicates locally, and only one window per hash is emitted. Repeated hashes are carried over to the next batch, so a
   passage that occurs in a third of all documents costs only a few entries per task.
2. Spark shuffles these entries into buckets by hash. When a hash occurs more than once, the window is marked as a
   duplicate in every document except the one with the smallest id.
3. The duplicate windows are shuffled by document and merged into maximal runs.
4. The runs are joined to the affected texts, and the words they cover are removed.

The bucket count scales with the corpus, and a second hash selects the bucket. Each 64-bit hash is therefore compared
with only about a million others, which keeps the false positive rate per window at about 1e-13 for any corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, struct

from genosieve.errors import SettingsError
from genosieve.llm.arrays import (
    encode_narrow_records,
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    unpack,
    decode_narrow_records,
)
from genosieve.llm.bloom import split_by_bloom_filter
from genosieve.llm.frames import (
    select_texts_with_id,
    materialize_and_free_shuffle,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from genosieve.llm.words import Words, mix64
from genosieve.session import get_shuffle_partitions
from genosieve.storage.working import reduce_output_partitions

WINDOW_WORDS = 50
# Maximum amount of input text whose windows go into one bucket.
BUCKET_BYTES = 8 << 20
BUCKET_BASE = 0xD6E8FEB86659FD93
# A run of consecutive windows in one document, starting at word positions [`first`, `end`).
RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("first", "<i4"), ("end", "<i4")])
# A row holds locally resolved runs (`settled`) or `entries` of (hash, doc_id - `base`, position) with byte sizes `widths`.
BUCKET_SCHEMA = "bucket int, entries binary, base long, widths binary, settled binary"
DEDUP_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<first: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs in a document with a smaller `doc_id`.

    Duplicates are detected on the original input. The first document to contain a passage keeps it, and repetition
    confined to one document is not removed. Whitespace after a removed word is dropped; everything else is preserved.

    Returns every input row and column, plus `n_words` (before removal), `n_removed` and `removed_spans`, the maximal
    intervals [`first`, `end`) of removed words. Existing columns with these names are overwritten. A null text stays
    null and has no words. Rows with a null `doc_id` take no part in deduplication. Rows that share a `doc_id` are
    treated as copies of one document and have the same positions removed. Empty input produces empty output.
    """
    if window_words < 1:
        raise SettingsError(f"a window needs at least one word, not {window_words}")
    duplicates_col = unique_column_name(docs, "_lost")
    runs = materialize_and_free_shuffle(
        reduce_output_partitions(
            _find_duplicate_runs(select_texts_with_id(docs), window_words)
        )
    )
    candidates, unaffected = split_by_bloom_filter(docs, runs)
    matched = candidates.join(
        runs.select(struct("*").alias(duplicates_col)),
        col("doc_id") == col(duplicates_col)["doc_id"],
        "left",
    )
    joined = matched.union(unaffected.select("*", lit(None)))

    @arrow_udf(DEDUP_RESULT_SCHEMA)
    def deduplicate_texts(texts: pa.Array, duplicate_runs: pa.Array) -> pa.Array:
        slices = slice_text_batches(
            [pa.record_batch({"text": texts, "runs": duplicate_runs})]
        )
        return pa.concat_arrays(
            [_remove_duplicate_runs(batch, window_words) for batch in slices]
        )

    result = deduplicate_texts(
        text_or_empty().cast("binary"), col(duplicates_col)["runs"]
    )
    text = coalesce(result["text"].cast("string"), col("text"))
    return with_struct_fields(joined, result.withField("text", text)).drop(
        duplicates_col
    )


def _find_duplicate_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return, for each affected document, the `runs` of windows that also occur in an earlier document.

    If such a window repeats within the document, at least one of its occurrences is included.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    num_buckets = num_partitions * (text_bytes // (num_partitions * BUCKET_BYTES) + 1)

    def shuffle_by_bucket(df: DataFrame) -> GroupedData:
        """Assign buckets to partitions round-robin and group by bucket. Hashing so few ids would cause skew."""
        return df.repartitionById(num_partitions, col("bucket")).groupBy("bucket")

    entries = texts.mapInArrow(
        partial(_hash_windows, width=width, buckets=num_buckets), BUCKET_SCHEMA
    )
    duplicates = shuffle_by_bucket(entries).applyInArrow(
        lambda rows: _find_duplicate_windows(rows, num_buckets),
        "bucket int, runs binary",
    )
    return shuffle_by_bucket(duplicates).applyInArrow(
        _group_runs_by_document, "doc_id long, runs binary"
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    carryover_hashes = np.empty(0, np.uint64)
    carryover_ids = np.empty(0, np.int64)
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        window_starts, offsets = words.windows(width)
        rows = owners(offsets)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        positions = (window_starts - words.offsets[rows]).astype(np.int32)
        hashes = words.rolling_hash(window_starts, width)
        all_hashes = np.append(hashes, carryover_hashes)
        all_ids = np.append(doc_ids, carryover_ids)
        is_duplicate, is_canonical, carryover_indices = _classify_windows(
            all_hashes, all_ids
        )
        carryover_hashes = all_hashes[carryover_indices]
        carryover_ids = all_ids[carryover_indices]
        is_duplicate = is_duplicate[: len(hashes)]
        is_canonical = is_canonical[: len(hashes)]

        bucket_ids = (
            mix64(words.rolling_hash(window_starts[is_canonical], width, BUCKET_BASE))
            % buckets
        )
        base_id = batch["doc_id"].to_numpy().min()
        entries, widths = encode_narrow_records(
            hashes[is_canonical],
            doc_ids[is_canonical] - base_id,
            positions[is_canonical],
        )
        runs = _merge(
            _single_window_runs(doc_ids[is_duplicate], positions[is_duplicate])
        )
        for bucketed in (
            _group_by_bucket(bucket_ids, entries=entries),
            _group_by_bucket(mix64(runs["doc_id"]) % buckets, settled=runs),
        ):
            num_rows = len(bucketed["bucket"])
            nulls = pa.nulls(num_rows, pa.binary())
            layout = {
                "base": pa.repeat(base_id, num_rows),
                "widths": pa.repeat(widths, num_rows),
            }
            yield pa.record_batch(
                {"bucket": None, "entries": nulls, **layout, "settled": nulls}
                | bucketed
            )


def _classify_windows(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a duplicate mask, a canonical mask and the indices of the canonical windows whose hash repeats.

    A window is a duplicate if its hash also occurs under a smaller document id. Each hash has exactly one canonical
    window, taken from the document with the smallest id.
    """
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    counts = np.diff(offsets)
    shared_indices = order[np.repeat(counts > 1, counts)]
    offsets = lengths_to_offsets(counts[counts > 1])
    groups = owners(offsets)
    in_later_doc = (
        doc_ids[shared_indices]
        > np.minimum.reduceat(doc_ids[shared_indices], offsets[:-1])[groups]
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_canonical = np.ones(len(hashes), bool)
    is_duplicate[shared_indices[in_later_doc]] = True
    is_canonical[shared_indices] = False
    shared_canonical_indices = shared_indices[~in_later_doc][
        run_offsets(groups[~in_later_doc])[:-1]
    ]
    is_canonical[shared_canonical_indices] = True
    return is_duplicate, is_canonical, shared_canonical_indices


def _find_duplicate_windows(bucket: pa.Table, buckets: int) -> pa.Table:
    parts = []
    for widths in pc.unique(bucket["widths"]).to_pylist():
        rows = bucket.filter(pc.equal(bucket["widths"], widths))
        entries, offsets = unpack(rows["entries"], f"V{sum(widths)}")
        hashes, id_deltas, positions = decode_narrow_records(entries, widths)
        parts.append(
            (hashes, id_deltas + rows["base"].to_numpy()[owners(offsets)], positions)
        )
    hashes, doc_ids, positions = map(np.concatenate, zip(*parts))
    is_duplicate, *_ = _classify_windows(hashes, doc_ids)
    runs = np.concatenate(
        [
            _single_window_runs(doc_ids[is_duplicate], positions[is_duplicate]),
            unpack(bucket["settled"], RUN_DTYPE)[0],
        ]
    )
    return pa.table(_group_by_bucket(mix64(runs["doc_id"]) % buckets, runs=runs))


def _group_runs_by_document(lost: pa.Table) -> pa.Table:
    runs = _merge(unpack(lost["runs"], RUN_DTYPE)[0])
    offsets = run_offsets(runs["doc_id"])
    return pa.table(
        {"doc_id": runs["doc_id"][offsets[:-1]], "runs": pack(runs, offsets)}
    )


def _group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack the values of each column into one row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    distinct_buckets = pa.array(buckets[order[offsets[:-1]]], pa.int32())
    return {"bucket": distinct_buckets} | {
        name: pack(values[order], offsets) for name, values in columns.items()
    }


def _single_window_runs(
    doc_ids: np.ndarray, positions: np.ndarray, run_length: int = 1
) -> np.ndarray:
    runs = np.empty(len(positions), RUN_DTYPE)
    runs["doc_id"], runs["first"], runs["end"] = (
        doc_ids,
        positions,
        positions + run_length,
    )
    return runs


def _merge(runs: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping runs within each document and return them in sorted order."""
    runs = runs[np.lexsort((runs["first"], runs["doc_id"]))]
    doc_prefix = owners(run_offsets(runs["doc_id"])) << 32
    is_run_start = np.ones(len(runs), bool)
    is_run_start[1:] = (doc_prefix + runs["first"])[1:] > np.maximum.accumulate(
        doc_prefix + runs["end"]
    )[:-1]
    merged = runs[is_run_start]
    merged["end"] = np.maximum.reduceat(runs["end"], np.flatnonzero(is_run_start))
    return merged


def _remove_duplicate_runs(batch: pa.RecordBatch, width: int) -> pa.StructArray:
    """Return `DEDUP_RESULT_SCHEMA` rows. The text is null for unaffected rows to avoid sending it back to the JVM."""
    has_duplicates = batch["runs"].is_valid()
    words = Words.of(batch["text"].filter(has_duplicates))
    spans = _covered_spans(words, batch["runs"].filter(has_duplicates), width)
    rows = np.flatnonzero(has_duplicates.to_numpy(zero_copy_only=False))[
        spans["doc_id"]
    ]
    starts = spans["first"].astype(np.int64)
    ends = spans["end"].astype(np.int64)
    span_offsets = pa.array(
        lengths_to_offsets(np.bincount(rows, minlength=len(batch))), pa.int32()
    )
    columns = {
        "text": pc.replace_with_mask(
            pa.nulls(len(batch), pa.binary()),
            has_duplicates,
            _remove_spans(words, spans),
        ),
        "n_words": Words.of(batch["text"]).counts,
        "n_removed": np.bincount(rows, ends - starts, len(batch)).astype(np.int64),
        "removed_spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["first", "end"])
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _covered_spans(words: Words, packed_runs: pa.Array, width: int) -> np.ndarray:
    """Return the maximal word spans covered by the runs' windows or by identical windows in the same text.

    In the result, `doc_id` is the index of the text in `words`.
    """
    runs, run_offsets_per_text = unpack(packed_runs, RUN_DTYPE)
    window_starts, offsets = words.windows(width)
    rows = owners(offsets)
    run_rows = owners(run_offsets_per_text)
    lengths = np.maximum(
        np.minimum(runs["end"], np.diff(offsets)[run_rows]) - runs["first"], 0
    )
    keys = words.rolling_hash(window_starts, width) ^ mix64(rows)
    is_duplicate = pc.is_in(
        keys, pa.array(keys[concat_ranges(offsets[run_rows] + runs["first"], lengths)])
    )
    is_duplicate = is_duplicate.to_numpy(zero_copy_only=False)
    return _merge(
        _single_window_runs(
            rows[is_duplicate],
            (window_starts - words.offsets[rows])[is_duplicate],
            width,
        )
    )


def _remove_spans(words: Words, spans: np.ndarray) -> pa.Array:
    """Return the texts with each span removed, from its first word up to the start of the following word."""
    rows = spans["doc_id"]
    word_starts = np.append(words.starts, len(words.data))
    span_starts = word_starts[words.offsets[rows] + spans["first"]]
    span_ends = np.minimum(
        word_starts[words.offsets[rows] + spans["end"]], words.text_offsets[rows + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([span_starts, span_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(
        rows, span_ends - span_starts, len(words.counts)
    ).astype(np.int64)
    return pack(
        words.data[keep_mask], words.text_offsets - lengths_to_offsets(removed_bytes)
    )

"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. Compute each text's shingle set digest, LSH band keys and packed signature in a single pass.
2. Deduplicate identical sets to one representative, so exact duplicates add no further work.
3. Treat representatives that share a band as candidates, and cluster those that may reach the threshold. Similarity
   is estimated from signature popcounts, corrected for random collisions.
4. Reread only the clustered texts and verify matches against their full shingle sets.

No bucket is dropped. A bucket too large for signature comparison becomes a cluster as is, and an exact filter on the
full sets prunes its dissimilar members before comparison (see `prefix_filter`).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    xxhash64,
)

from genosieve.llm.arrays import pack, slice_text_batches
from genosieve.llm.bloom import split_by_bloom_filter
from genosieve.llm.frames import select_texts_with_id, materialize_and_free_shuffle
from genosieve.llm.group_links import BLOCK_MEMBERS, find_components_within_groups
from genosieve.llm.minhash import MinHash
from genosieve.llm.prefix_filter import possible_partners
from genosieve.operators.joins import skew_join
from genosieve.storage.working import reduce_output_partitions, working_folder

# Maximum bucket size, in blocks, for signature comparison. This also caps how often each signature is replicated.
ESTIMATED_BLOCKS = 16
SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary, band_keys array<long>"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest id in its connected component) and `kept`.

    ASCII letters are lowercased. A text with too few words forms one shingle; a null text or one without words has no
    shingles and matches nothing. Rows with a null `doc_id` are dropped. Rows that share a `doc_id` form one graph node,
    but each appears in the result. Other columns are ignored, and empty input returns an empty result.
    `block_members` limits the work per task and does not affect the result.
    """
    texts = select_texts_with_id(docs)
    with working_folder(docs.sparkSession) as work_dir:
        sketches = materialize_and_free_shuffle(
            texts.mapInArrow(
                partial(_compute_sketches, minhash=minhash), SKETCH_SCHEMA
            ),
            work_dir,
        )
        representatives = materialize_and_free_shuffle(
            _select_representatives(sketches), work_dir
        )
        clusters = _find_candidate_clusters(
            representatives, minhash, work_dir, block_members
        ).toDF("doc_id", "group")

        candidates = skew_join(
            split_by_bloom_filter(texts, clusters)[0], clusters, ["doc_id"]
        )
        shingle_sets = candidates.mapInArrow(
            partial(_compute_shingle_sets, minhash=minhash),
            "group long, node long, payload binary",
        )
        prefilter = partial(possible_partners, percent=minhash.percent)
        components = find_components_within_groups(
            shingle_sets,
            minhash.exact_matcher,
            work_dir,
            block_members,
            thin_out=prefilter,
        )

        digest_components = skew_join(
            representatives.select("digest", "node"), components, ["node"], "left"
        )
        members = skew_join(
            sketches.select("doc_id", "n_shingles", "digest"),
            digest_components,
            ["digest"],
            "left",
        )
        component_id = coalesce("component", "node", "doc_id").alias("component_id")
        groups = materialize_and_free_shuffle(
            reduce_output_partitions(
                members.select("doc_id", "n_shingles", component_id)
            )
        )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep only rows whose `doc_id` is null or the smallest in its near-duplicate group."""
    duplicates = find_near_duplicate_groups(docs, minhash).filter(~col("kept"))
    candidates, non_candidates = split_by_bloom_filter(docs, duplicates)
    return candidates.join(
        duplicates, candidates["doc_id"] == duplicates["doc_id"], "left_anti"
    ).union(non_candidates)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = list(minhash.shingle_sets(batch["text"]))
        min_hashes = minhash.minima(shingle_sets)
        signatures = minhash.signatures(min_hashes)
        band_keys = minhash.band_keys(min_hashes)
        row_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": pack(
                    signatures.ravel(), row_offsets * signatures.shape[1]
                ),
                "band_keys": pa.ListArray.from_arrays(
                    row_offsets * band_keys.shape[1], band_keys.ravel()
                ),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = pa.array(
            [shingles.tobytes() for shingles in minhash.shingle_sets(batch["text"])],
            pa.binary(),
        )
        yield pa.record_batch(
            {"group": batch["group"], "node": batch["doc_id"], "payload": shingle_sets}
        )


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets by digest, keeping the smallest `doc_id` as `node`."""
    sketch_aggs = (any_value(name).alias(name) for name in ("signature", "band_keys"))
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *sketch_aggs)
    )


def _find_candidate_clusters(
    representatives: DataFrame, minhash: MinHash, work_dir: str, block_members: int
) -> DataFrame:
    """Find connected components of nodes that share an LSH bucket and whose signatures indicate a possible match.

    Near-duplicates collide in many bands. Buckets are keyed by a hash of their members, so identical buckets are
    processed only once.
    """
    bands = representatives.select("node", explode("band_keys").alias("key"))
    buckets = bands.groupBy("key").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    collisions = (
        skew_join(bands, buckets.filter("size > 1"), ["key"])
        .select("group", "size", "node")
        .distinct()
    )
    members = materialize_and_free_shuffle(
        reduce_output_partitions(collisions), work_dir
    )

    is_oversized = col("size") > ESTIMATED_BLOCKS * block_members
    oversized = members.filter(is_oversized)
    min_nodes = oversized.groupBy("group").agg(F.min("node").alias("first"))
    star_edges = (
        None
        if oversized.isEmpty()
        else skew_join(oversized, min_nodes, ["group"]).select("first", "node")
    )
    signatures = skew_join(
        members.filter(~is_oversized),
        representatives.selectExpr("node", "signature AS payload"),
        ["node"],
    )
    return find_components_within_groups(
        signatures, minhash.estimate_matcher, work_dir, block_members, star_edges
    )

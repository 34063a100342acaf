"""Biospecimens that are the same person, found by rare variants or MinHash bands and confirmed on their full sets."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from genosieve.errors import SettingsError
from genosieve.functions.variants import variant_hash
from genosieve.operators.joins import skew_join
from genosieve.operators.pairs import block_join
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import materialize

# A variant is rare if it occurs in at most this many sets, which bounds the number of pairs generated per row.
MAX_RARE_CARRIERS = 32
# Signatures are computed in groups of MinHash values small enough for Spark's code generation.
SIGNATURE_GROUPS = 8
HASHES_PER_GROUP = 32
NUM_HASHES = SIGNATURE_GROUPS * HASHES_PER_GROUP
# Expected band collisions for a pair exactly at the threshold, giving over 99% recall for such pairs.
EXPECTED_BAND_COLLISIONS = 9
# Unrelated samples are at most as similar as the threshold to this power: 0.46 for 0.7, which is high even for genomes.
DISSIMILAR_PAIR_EXPONENT = 2.2
# Number of sets sampled to measure the actual background similarity. This affects the cost of banding, not recall.
CALIBRATION_SETS = 256
# Prune a candidate pair if its estimated similarity is more than this many standard deviations below the threshold.
ESTIMATE_MARGIN = 4


def find_duplicate_samples(
    carried: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Return biospecimen pairs whose variant sets reach `min_similarity`, with their exact Jaccard similarity.

    Identical sets are deduplicated first, so they are always found without being compared. Recall is also exact if
    either set has enough rare variants. For other pairs, the false negative rate is below 1% at the
    threshold, and much lower above it.
    """
    if not 0 < min_similarity <= 1:
        raise SettingsError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    calls = materialize(
        carried.selectExpr("biospecimen_id AS sample", *VARIANT_KEY)
        .filter("sample IS NOT NULL")
        .distinct()
    )
    members = _group_identical_sets(calls)
    sets = members.filter("sample = set_id").select("set_id", "size")
    elements = skew_join(calls.withColumnRenamed("sample", "set_id"), sets, ["set_id"])

    hashed = elements.select("set_id", "size", variant_hash().alias("variant"))
    candidates = materialize(find_candidate_pairs(hashed, min_similarity))
    candidate_ids = candidates.selectExpr(
        "explode(array(set_a, set_b)) AS set_id"
    ).distinct()
    candidate_calls = materialize(
        skew_join(
            calls.withColumnRenamed("sample", "set_id"),
            candidate_ids,
            ["set_id"],
            "left_semi",
        )
    )
    calls_a, calls_b = (
        candidate_calls.selectExpr(f"set_id AS set_{side}", *VARIANT_KEY)
        for side in "ab"
    )
    similar_pairs = (
        skew_join(
            block_join(candidates, calls_a, ["set_a"]),
            calls_b,
            ["set_b", *VARIANT_KEY],
            "left_semi",
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
        .filter(col("similarity") >= min_similarity)
    )
    pairs = similar_pairs.union(
        members.filter("sample != set_id")
        .selectExpr("set_id", "set_id", "size", "1D")
        .distinct()
    )
    for side in "ab":
        samples = members.selectExpr(f"set_id AS set_{side}", f"sample AS {side}")
        pairs = block_join(materialize(pairs), samples, [f"set_{side}"])
    return pairs.filter("set_a != set_b OR a < b").selectExpr(
        "least(a, b) AS sample_a", "greatest(a, b) AS sample_b", "shared", "similarity"
    )


def find_candidate_pairs(elements: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs of sets (`set_id`, `size`, `variant`) that may reach the threshold, with both sizes.

    A set is distinctive if no other can reach the threshold without sharing one of its rare variants. Prefix filtering
    finds all of its matches at a cost linear in the row count. Only the remaining sets go through MinHash LSH.
    """
    materialized = materialize(elements)
    counts = materialized.groupBy("variant").agg(count("*").alias("carriers"))
    rare_elements = materialize(
        skew_join(
            materialized,
            counts.filter(col("carriers") <= MAX_RARE_CARRIERS),
            ["variant"],
        )
    )
    prefixes = materialize(_compute_prefixes(rare_elements, threshold))
    pairs = _find_prefix_pairs(rare_elements, prefixes, threshold)
    non_distinctive = skew_join(
        materialized,
        prefixes.filter("is_distinctive").select("set_id"),
        ["set_id"],
        "left_anti",
    )
    signatures = materialize(_compute_signatures(non_distinctive))
    num_sets = signatures.count()
    return (
        pairs.unionByName(_find_lsh_pairs(signatures, num_sets, threshold))
        if num_sets > 1
        else pairs
    )


def _compute_prefixes(rare_elements: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's prefix: its variants with at most `level` carriers. `rest` is the size of the suffix.

    The level is the lowest at which the suffix alone cannot reach the threshold. If there is none, the set is not
    distinctive and its prefix contains all of its rare variants.
    """
    rarity_window = Window.partitionBy("set_id").orderBy("carriers")
    level_counts = rare_elements.groupBy("set_id", "size", "carriers").count()
    suffix_sizes = level_counts.withColumn(
        "rest", col("size") - F.sum("count").over(rarity_window)
    )
    is_prefix_sufficient = col("rest") / col("size") < threshold
    return suffix_sizes.groupBy("set_id").agg(
        F.min(
            when(is_prefix_sufficient, col("carriers")).otherwise(MAX_RARE_CARRIERS)
        ).alias("level"),
        coalesce(F.max(when(is_prefix_sufficient, col("rest"))), F.min("rest")).alias(
            "rest"
        ),
        bool_or(is_prefix_sufficient).alias("is_distinctive"),
    )


def _find_prefix_pairs(
    rare_elements: DataFrame, prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that include a distinctive set and whose prefixes overlap enough to reach the threshold.

    The overlap is exact up to the lower of the two levels. Any further overlap is bounded by that set's suffix size.
    """
    fields = ("size", "level", "rest", "is_distinctive")
    inverted_index = (
        skew_join(rare_elements.filter("carriers > 1"), prefixes, ["set_id"])
        .filter("carriers <= level")
        .groupBy("variant")
        .agg(collect_list(struct("set_id", *fields)).alias("sets"))
    )
    matches = inverted_index.selectExpr("explode(sets) AS a", "sets").selectExpr(
        "a", "explode(sets) AS b"
    )
    columns = [
        f"{side}.{name} AS {name.removesuffix('_id')}_{side}"
        for name in ("set_id", *fields)
        for side in "ab"
    ]
    pairs = matches.filter(
        "a.set_id < b.set_id AND (a.is_distinctive OR b.is_distinctive)"
    ).selectExpr(*columns)
    max_overlap = "least(if(level_a <= level_b, count + rest_a, size_a), if(level_b <= level_a, count + rest_b, size_b))"
    bounds = (
        pairs.groupBy(*pairs.columns)
        .count()
        .selectExpr("set_a", "set_b", "size_a", "size_b", f"{max_overlap} AS most")
    )
    return bounds.filter(expr("most / (size_a + size_b - most)") >= threshold).drop(
        "most"
    )


def _find_lsh_pairs(
    signatures: DataFrame, num_sets: int, threshold: float
) -> DataFrame:
    """Return similar pairs that share an LSH bucket among `num_sets` materialized signatures. No bucket is skipped."""
    band_length = _choose_band_length(signatures, num_sets, threshold)
    num_bands = math.ceil(EXPECTED_BAND_COLLISIONS / threshold**band_length)
    band_values = ", ".join(
        f"signature[pmod(hash(band, {position}), {NUM_HASHES})]"
        for position in range(band_length)
    )
    banded = signatures.selectExpr(
        "set_id", "signature", f"explode(sequence(1, {num_bands})) AS band"
    )
    buckets = materialize(
        banded.selectExpr("set_id", f"xxhash64(band, {band_values}) AS bucket")
    )

    collisions = block_join(
        buckets.toDF("set_a", "bucket"), buckets.toDF("set_b", "bucket"), ["bucket"]
    )
    pairs = collisions.filter("set_a < set_b").select("set_a", "set_b").distinct()
    for side in "ab":
        pairs = skew_join(
            pairs, signatures.toDF(f"set_{side}", f"size_{side}", side), [f"set_{side}"]
        )
    min_matches = NUM_HASHES * threshold - ESTIMATE_MARGIN * math.sqrt(
        NUM_HASHES * threshold * (1 - threshold)
    )
    return pairs.filter(
        f"size(array_intersect(a, b)) >= {math.floor(min_matches)}"
    ).drop("a", "b")


def _choose_band_length(signatures: DataFrame, num_sets: int, threshold: float) -> int:
    """Choose the band length that minimizes row count. Longer bands give fewer false positives, but more are needed."""
    decay_rate = -DISSIMILAR_PAIR_EXPONENT * math.log(min(threshold, 0.9))
    lengths = range(1, math.ceil(math.log(num_sets + 2) / decay_rate) + 1)
    sampled = (
        signatures.orderBy(xxhash64("set_id"))
        .limit(CALIBRATION_SETS)
        .select("set_id", "signature")
    )
    pairs = sampled.toDF("set_a", "a").join(
        broadcast(sampled.toDF("set_b", "b")), expr("set_a < set_b")
    )
    similarities = pairs.selectExpr(
        f"size(array_intersect(a, b)) / {NUM_HASHES} AS agreement"
    )
    collision_rates = similarities.agg(
        *(avg(F.pow("agreement", length)) for length in lengths)
    ).first()
    return min(
        lengths,
        key=lambda length: (1 + num_sets * collision_rates[length - 1])
        / threshold**length,
    )


def _compute_signatures(elements: DataFrame) -> DataFrame:
    minhash_sql = ", ".join(
        f"min(xxhash64(seeded, {seed}))" for seed in range(HASHES_PER_GROUP)
    )
    return (
        elements.selectExpr("*", f"explode(sequence(1, {SIGNATURE_GROUPS})) AS part")
        .withColumn("seeded", xxhash64("variant", "part"))
        .groupBy("set_id", "size", "part")
        .agg(expr(f"array({minhash_sql}) AS minima"))
        .groupBy("set_id", "size")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(part, minima))).minima) AS signature"
            )
        )
    )


def _group_identical_sets(calls: DataFrame) -> DataFrame:
    """Return the set `size` and `set_id` (the lowest sample id with the same 128-bit fingerprint) for each `sample`."""
    fingerprint = ["size", "low_bits", "high_bits"]
    hash_exprs = (
        bit_xor(xxhash64(lit(name), *VARIANT_KEY)).alias(name)
        for name in fingerprint[1:]
    )
    samples = calls.groupBy("sample").agg(count("*").alias("size"), *hash_exprs)
    representatives = samples.groupBy(*fingerprint).agg(F.min("sample").alias("set_id"))
    return materialize(
        skew_join(samples, representatives, fingerprint).select(
            "sample", "set_id", "size"
        )
    )

"""Analyses of known-variant databases and other annotation sources: catalogue, duplicates and release diffs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, lit, nanvl

from genosieve.functions.annotations import (
    BENIGN_TERMS,
    has_significance,
    is_disease_causing,
    is_pathogenic,
)
from genosieve.functions.text import concat_distinct
from genosieve.functions.variants import has_complete_variant_key, variant_hash
from genosieve.operators.screens import VariantScreen
from genosieve.schema import VARIANT_KEY
from genosieve.sources.annotations import AnnotationSources

COHORT_FREQUENCIES = ("twinsuk_af", "alspac_af", "uk10k_af")
# Caps the duplicate-variant prefilter at 8 MB of rows, regardless of source size. Its capacity is about two million
# variants; beyond that the false positive rate rises, but results are unaffected.
REPEAT_SCREEN_WORDS = 1 << 19


def get_known_entries(clinvar: DataFrame, hgmd: DataFrame) -> DataFrame:
    """Return the variant key and `variation_id` or `hgmd_id` of each entry that makes a variant reportable."""
    clinvar_entries = clinvar.filter(is_pathogenic()).selectExpr(
        *VARIANT_KEY, "name AS variation_id"
    )
    hgmd_entries = hgmd.filter(is_disease_causing()).selectExpr(
        *VARIANT_KEY, "id AS hgmd_id"
    )
    return clinvar_entries.dropna().unionByName(
        hgmd_entries.dropna(), allowMissingColumns=True
    )


def build_known_catalogue(clinvar: DataFrame, hgmd: DataFrame) -> DataFrame:
    """Return one row per known pathogenic variant, with its `sources` and their IDs."""
    per_variant = (
        get_known_entries(clinvar, hgmd)
        .groupBy(*VARIANT_KEY)
        .agg(
            concat_distinct("variation_id").alias("variation_ids"),
            concat_distinct("hgmd_id").alias("hgmd_ids"),
        )
    )
    sources_expr = "CASE WHEN hgmd_ids IS NULL THEN 'clinvar' WHEN variation_ids IS NULL THEN 'hgmd' ELSE 'both' END"
    return per_variant.selectExpr(
        *VARIANT_KEY, f"{sources_expr} AS sources", "variation_ids", "hgmd_ids"
    )


def get_benign_variants(clinvar: DataFrame) -> DataFrame:
    """Return the distinct variants with any benign or likely benign ClinVar row, with `called_benign` set to true."""
    benign = clinvar.filter(has_significance((*BENIGN_TERMS, "/".join(BENIGN_TERMS))))
    return benign.selectExpr(*VARIANT_KEY, "true AS called_benign").distinct()


def find_source_conflicts(
    clinvar: DataFrame, hgmd: DataFrame, dbnsfp: DataFrame, af_threshold: float = 0.01
) -> DataFrame:
    """Find known pathogenic variants that are also benign in ClinVar or whose cohort frequency reaches `af_threshold`."""
    max_af = greatest(
        *(nanvl(name, lit(None).cast("double")) for name in COHORT_FREQUENCIES)
    )
    frequencies = (
        dbnsfp.filter(max_af.isNotNull())
        .groupBy(*VARIANT_KEY)
        .agg(F.max(max_af).alias("max_cohort_af"))
    )
    return (
        build_known_catalogue(clinvar, hgmd)
        .join(get_benign_variants(clinvar), list(VARIANT_KEY), "left")
        .join(frequencies, list(VARIANT_KEY), "left")
        .selectExpr(
            *VARIANT_KEY,
            "sources",
            "called_benign IS NOT NULL AS called_benign",
            "max_cohort_af",
        )
        .filter(col("called_benign") | (col("max_cohort_af") >= af_threshold))
    )


def find_duplicate_variants(sources: AnnotationSources) -> DataFrame:
    """Find variants with multiple usable rows in a source, with their total and distinct row counts.

    Most variants occur once. Counting by variant hash filters those out first, so full rows are shuffled and compared
    only for candidate duplicates.
    """

    def count_candidate_rows(name: str, df: DataFrame) -> DataFrame:
        valid_rows = df.filter(has_complete_variant_key())
        duplicate_hashes = (
            valid_rows.groupBy(variant_hash().alias("key")).count().filter("count > 1")
        )
        candidates = VariantScreen.of_hashes(
            duplicate_hashes, col("key"), REPEAT_SCREEN_WORDS
        ).apply(valid_rows)
        row_counts = candidates.groupBy(*df.columns).agg(count("*").alias("copies"))
        return row_counts.select(lit(name).alias("table_name"), *VARIANT_KEY, "copies")

    return (
        reduce(
            DataFrame.union,
            (
                count_candidate_rows(name, df)
                for name, df in sources.usable().tables().items()
            ),
        )
        .groupBy("table_name", *VARIANT_KEY)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def diff_releases(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the HGMD IDs whose row sets differ between releases, and whether their class or variant changed.

    Row sets are compared using per-release presence flags on each row and then each variant, without collecting them.
    """
    releases = previous.selectExpr("*", "true AS before", "false AS after").unionByName(
        latest.selectExpr("*", "false AS before", "true AS after")
    )
    presence_flags = (
        bool_or("before").alias("before"),
        bool_or("after").alias("after"),
    )
    distinct_rows = (
        releases.filter("id IS NOT NULL").groupBy(*latest.columns).agg(*presence_flags)
    )
    disease_causing = is_disease_causing().eqNullSafe(True)
    per_variant = distinct_rows.groupBy("id", *VARIANT_KEY).agg(
        *presence_flags,
        expr("bool_or(before != after) AS differs"),
        bool_or(col("before") & disease_causing).alias("was_dm"),
        bool_or(col("after") & disease_causing).alias("is_dm"),
    )
    per_id = per_variant.groupBy("id").agg(
        *presence_flags,
        *(bool_or(flag).alias(flag) for flag in ("differs", "was_dm", "is_dm")),
        expr("bool_or(before != after) AS variants_differ"),
    )
    return per_id.filter("differs").selectExpr(
        "id AS hgmd_id",
        "CASE WHEN NOT before THEN 'added' WHEN NOT after THEN 'removed' ELSE 'changed' END AS difference",
        "was_dm",
        "is_dm",
        "before AND after AND variants_differ AS moved",
    )

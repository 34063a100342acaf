"""Inheritance analyses: jointly called trios, family segregation and pedigree traversal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from genosieve.functions.genotypes import (
    allele_fraction,
    alternate_reads,
    copies_by_fraction,
    informative_reads,
    reference_reads,
)
from genosieve.functions.text import concat_distinct
from genosieve.functions.variants import is_autosomal, variant_label
from genosieve.operators.annotation import Annotation
from genosieve.operators.calls import first_sample_calls, is_plain_site
from genosieve.operators.filtering import filter_candidates, prefilter_calls
from genosieve.operators.graphs import shortest_paths
from genosieve.operators.joins import skew_join
from genosieve.operators.pairs import block_join
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.working import materialize

# Allele depth columns for the child, father and mother in the output of `extract_trio_calls`.
TRIO_DEPTHS = ("ad", "father_ad", "mother_ad")


def get_trios(biospecimens: DataFrame) -> DataFrame:
    """Return the sample sheet rows with distinct child, father and mother IDs."""
    return biospecimens.filter(
        "father_id != mother_id AND biospecimen_id NOT IN (father_id, mother_id)"
    )


def extract_trio_calls(
    records: DataFrame,
    biospecimens: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    screened_for: Annotation | None = None,
) -> DataFrame:
    """Extract child calls at plain sites of jointly called files, with parental allele depths from the same record.

    Depths are null for a parent missing from the record. If `screened_for` is set, calls that cannot pass the filter
    for that annotation are dropped before the sample sheet join.
    """
    joint_calls = first_sample_calls(
        records.filter("size(genotypes) >= 3"), settings
    ).filter(is_plain_site())
    if screened_for:
        joint_calls = prefilter_calls(joint_calls, screened_for, settings)
    projected_calls = joint_calls.selectExpr(
        "* EXCEPT (genotypes)",
        "genotypes.sample_id AS members",
        "genotypes.allele_depths AS member_depths",
    )
    parents = get_trios(biospecimens).select("biospecimen_id", "father_id", "mother_id")
    return skew_join(projected_calls, parents, ["biospecimen_id"]).selectExpr(
        "* EXCEPT (members, member_depths)",
        "get(member_depths, int(array_position(members, father_id)) - 1) AS father_ad",
        "get(member_depths, int(array_position(members, mother_id)) - 1) AS mother_ad",
    )


def is_de_novo(min_reads: int = 10) -> Column:
    """Return whether the child carries a variant with no alternate reads in either parent, given enough coverage."""
    father_hom_ref, mother_hom_ref = (
        (alternate_reads(ad) == 0) & (reference_reads(ad) >= min_reads)
        for ad in TRIO_DEPTHS[1:]
    )
    return (
        col("carried")
        & (informative_reads("ad") >= min_reads)
        & father_hom_ref
        & mother_hom_ref
    )


def parental_origin(settings: FilterSettings = DEFAULT_SETTINGS) -> Column:
    """Return "paternal" or "maternal" if only that parent carries a heterozygous child's variant, otherwise null."""
    (child, father, mother), min_fraction = (
        map(allele_fraction, TRIO_DEPTHS),
        settings.min_fraction,
    )
    from_one_parent = child.between(min_fraction, 1 - min_fraction) & (
        (father >= min_fraction) != (mother >= min_fraction)
    )
    return when(
        from_one_parent, when(father >= min_fraction, "paternal").otherwise("maternal")
    )


def find_de_novo_variants(
    records: DataFrame,
    biospecimens: DataFrame,
    annotation: Annotation,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find deleterious de novo variants per file and child."""
    calls = extract_trio_calls(records, biospecimens, settings, screened_for=annotation)
    return (
        filter_candidates(calls.filter(is_de_novo()), annotation.rows, settings)
        .groupBy("file_id", "biospecimen_id", *VARIANT_KEY)
        .agg(
            F.max("variant_allele_fraction").alias("child_fraction"),
            concat_distinct("symbol").alias("symbols"),
        )
    )


def find_compound_heterozygotes(
    records: DataFrame,
    biospecimens: DataFrame,
    annotation: Annotation,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find all pairs of one paternal and one maternal deleterious variant per child and gene.

    Both sides are deduplicated before the join to avoid generating redundant pairs. The block join spreads the work
    across tasks when a child has many variants in one gene.
    """
    join_keys = ["biospecimen_id", "symbol"]
    calls = extract_trio_calls(records, biospecimens, settings, screened_for=annotation)
    origins = ("paternal", "maternal")
    inherited = materialize(
        filter_candidates(
            calls.withColumn("origin", parental_origin(settings)),
            annotation.rows,
            settings,
        )
        .filter("symbol IS NOT NULL")
        .groupBy(*join_keys, variant_label().alias("variant"))
        .agg(*(expr(f"bool_or(origin = '{origin}') AS {origin}") for origin in origins))
    )
    paternal, maternal = (
        inherited.filter(side).selectExpr(*join_keys, f"variant AS {side}_variant")
        for side in origins
    )
    return block_join(paternal, maternal, join_keys).filter(
        "paternal_variant != maternal_variant"
    )


def compute_mendelian_error_rates(
    calls: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Mendelian error rate of autosomal trio `calls` per file and child.

    A child's alternate allele count must be between the number of homozygous alternate parents and the number of
    carrier parents. Calls are excluded if any trio member has a null allele fraction.
    """
    depth_cols = dict(zip(("child", "father", "mother"), TRIO_DEPTHS))
    error_expr = "greatest(int(father = 2) + int(mother = 2) - child, child - int(father > 0) - int(mother > 0)) > 0"
    return (
        calls.filter(is_autosomal())
        .withColumns(
            {
                member: allele_fraction(depth_col)
                for member, depth_col in depth_cols.items()
            }
        )
        .withColumns(
            {
                member: copies_by_fraction(col(member), settings.min_fraction)
                for member in depth_cols
            }
        )
        .withColumn("impossible", expr(error_expr))
        .groupBy("file_id", "biospecimen_id")
        .agg(
            count("impossible").alias("records"), count_if("impossible").alias("errors")
        )
        .filter("records > 0")
        .selectExpr("*", "try_divide(errors, records) AS error_rate")
    )


def analyze_segregation(
    carriers: DataFrame, biospecimens: DataFrame, sequenced_samples: DataFrame
) -> DataFrame:
    """Count carriers per informative family and variant, and flag variants that segregate with the disease.

    A family is informative if at least two members are sequenced and of known status, and at least one is affected.
    """
    members = biospecimens.select("biospecimen_id", "family_id", "affected").dropna()

    def count_by_status(suffix: str) -> tuple[Column, Column]:
        return expr(f"count_if(affected) AS affected_{suffix}"), expr(
            f"count_if(NOT affected) AS unaffected_{suffix}"
        )

    informative_families = (
        members.join(sequenced_samples, "biospecimen_id", "left_semi")
        .groupBy("family_id")
        .agg(*count_by_status("members"))
        .filter("affected_members > 0 AND affected_members + unaffected_members > 1")
    )
    counts = (
        skew_join(carriers, members, ["biospecimen_id"])
        .groupBy("family_id", *VARIANT_KEY)
        .agg(*count_by_status("carriers"))
    )
    return skew_join(counts, informative_families, ["family_id"]).selectExpr(
        "family_id",
        *VARIANT_KEY,
        "affected_members",
        "unaffected_members",
        "affected_carriers",
        "unaffected_carriers",
        "affected_carriers = affected_members AND unaffected_carriers = 0 AS segregates",
    )


def trace_carrier_ancestry(carriers: DataFrame, biospecimens: DataFrame) -> DataFrame:
    """Count the ancestors reachable through carrier parents and find the most distant, per carrier and variant."""
    vertices = materialize(carriers.withColumnRenamed("biospecimen_id", "source"))
    parents = biospecimens.selectExpr(
        "biospecimen_id AS source", "explode(array(father_id, mother_id)) AS target"
    )
    edges = skew_join(vertices, parents.dropna(), ["source"])
    carrier_edges = skew_join(
        edges,
        vertices.withColumnRenamed("source", "target"),
        ["target", *VARIANT_KEY],
        "left_semi",
    )
    lineages = (
        shortest_paths(carrier_edges, VARIANT_KEY)
        .groupBy("source", *VARIANT_KEY)
        .agg(
            expr("min_by(target, struct(-steps, target)) AS origin_id"),
            F.max("steps").alias("generations"),
            count("*").alias("ancestors"),
        )
    )
    return vertices.join(lineages, ["source", *VARIANT_KEY], "left").selectExpr(
        "source AS biospecimen_id",
        *VARIANT_KEY,
        "coalesce(origin_id, source) AS origin_id",
        "coalesce(generations, 0) AS generations",
        "coalesce(ancestors, 0) AS ancestors",
    )

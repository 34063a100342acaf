"""Variant filtering plans."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genosieve.analyses.tuning import count_filter_outcomes, sweep_thresholds
from genosieve.functions.text import stringify_array_columns
from genosieve.jobs.annotation_store import (
    read_annotation_store,
    write_annotation_store,
)
from genosieve.operators.annotation import (
    build_annotation_for_gene_lists,
    explode_by_gene_list,
)
from genosieve.operators.calls import every_sample_calls, is_carried_call
from genosieve.operators.filtering import (
    filter_variants,
    filter_candidates,
    filter_deleterious_calls,
    report_layout,
    prefilter_calls,
)
from genosieve.operators.joins import skew_join
from genosieve.operators.multiallelic import carried_split_calls
from genosieve.plans.folder import DataFolder
from genosieve.schema import GNOMAD_FREQUENCY, TOPMED_FREQUENCY, VARIANT_KEY
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.locations import Location
from genosieve.storage.working import resolve_output_path

STRICT_SETTINGS = FilterSettings(
    max_frequency=0.00005, max_damage=0.8, min_fraction=0.3, known_sources=()
)


def filter_all_genes(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return annotated calls in any gene that are rare and likely damaging, or known to be pathogenic."""
    return report_layout(DataFolder(spark, data_dir, settings).deleterious())


def filter_gene_list(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "cardiac",
    settings: FilterSettings = DEFAULT_SETTINGS,
    gene_list: str | None = None,
) -> DataFrame:
    """Filter variants within a stored gene list, or the list in the text file `gene_list` if given.

    A database entry is used only if its own gene is on the list.
    """
    data = DataFolder(spark, data_dir, settings)
    records, sources, genes = run_concurrently(
        spark,
        lambda: data.records,
        lambda: data.sources,
        lambda: data.chosen_genes(list_name, gene_list),
    )
    return report_layout(filter_variants(records, sources, settings, genes))


def filter_clinvar_only(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter variants without reading HGMD or including its columns, for users without an HGMD licence."""
    return filter_all_genes(
        spark, data_dir, replace(settings, known_sources=("ClinVar",))
    )


def filter_hgmd_only(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter variants with HGMD as the only known-variant source, without reading ClinVar."""
    return filter_all_genes(spark, data_dir, replace(settings, known_sources=("HGMD",)))


def filter_strict_no_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter variants by frequency and predicted damage, with stricter thresholds and no known-variant sources."""
    return filter_all_genes(spark, data_dir, STRICT_SETTINGS)


def filter_stored_annotation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter all genes with one join instead of four, using the annotation store in `output` (built if missing)."""
    data = DataFolder(spark, data_dir, settings)
    path = resolve_output_path(spark, output, "annotation_store")
    store_exists = Location(spark, path).child("_SUCCESS").exists()
    annotation = (
        read_annotation_store(spark, path)
        if store_exists
        else write_annotation_store(data.sources, path)
    )
    return report_layout(filter_deleterious_calls(data.carried(), annotation, settings))


def filter_study_cohorts(
    spark: SparkSession,
    data_dir: str,
    studies: Sequence[str] = ("ST_VORNEL", "ST_KASPIT"),
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return deleterious variants for the biospecimens enrolled in the given studies."""
    data = DataFolder(spark, data_dir, settings)
    enrolled = data.biospecimens.filter(col("study_id").isin(list(studies))).select(
        "biospecimen_id", "study_id"
    )
    annotation = data.annotation()
    candidates = skew_join(
        prefilter_calls(data.carried(), annotation, settings),
        enrolled,
        ["biospecimen_id"],
    )
    return report_layout(
        filter_candidates(candidates, annotation.rows, settings),
        first=["study_id", "file_id"],
    )


def filter_every_gene_list(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the `filter_gene_list` result for every stored list in a single pass over the calls."""
    data = DataFolder(spark, data_dir, settings)
    gene_lists = data.gene_lists()
    # Stringify the short arrays up front to reduce shuffle size and avoid formatting them once per gene list.
    calls = stringify_array_columns(data.carried())
    deleterious = filter_deleterious_calls(
        calls, build_annotation_for_gene_lists(data.sources, gene_lists), settings
    )
    return report_layout(
        explode_by_gene_list(deleterious, gene_lists), first=["list_name", "file_id"]
    )


def filter_every_sample(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter variants for every sample in joint-called files; `filter_all_genes` uses only the first sample."""
    data = DataFolder(spark, data_dir, settings)
    calls = every_sample_calls(data.records, settings).filter(is_carried_call())
    return report_layout(
        filter_deleterious_calls(calls, data.annotation(), settings),
        first=["sample_no", "file_id"],
    )


def filter_max_population_af(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter variants using the maximum of the gnomAD and TOPMed allele frequencies."""
    settings = replace(settings, frequency_columns=(GNOMAD_FREQUENCY, TOPMED_FREQUENCY))
    return report_layout(
        DataFolder(spark, data_dir, settings).deleterious(), last=[TOPMED_FREQUENCY]
    )


def filter_multiallelic_sites(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deleterious variants that the standard filter misses because their records are multiallelic."""
    data = DataFolder(spark, data_dir, settings)
    deleterious = filter_deleterious_calls(
        carried_split_calls(data.records, settings), data.annotation(), settings
    )
    return stringify_array_columns(
        deleterious.selectExpr(
            *(
                "file_id",
                "biospecimen_id",
                *VARIANT_KEY,
                "allele_no",
                "consequence",
                "vep_impact",
                "symbol",
            ),
            *(
                "variant_allele_fraction",
                "adjusted_calls",
                "max_gnomad_topmed",
                "pred_count_ratio_d2t",
            ),
            *("variation_id", "hgmd_id"),
        )
    )


def filter_funnel(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each file's records by the step that dropped them or the reason they passed, to explain report size."""
    data = DataFolder(spark, data_dir, settings)
    return count_filter_outcomes(data.records, data.annotation(), settings)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    max_frequencies: Sequence[float] = (0.00001, 0.0001, 0.001, 0.01),
    min_damages: Sequence[float] = (0.3, 0.5, 0.7),
    min_fractions: Sequence[float] = (0.1, 0.2, 0.3),
) -> DataFrame:
    """Compute result sizes over a grid of thresholds, for tuning before a run."""
    data = DataFolder(spark, data_dir)
    return sweep_thresholds(
        data.records, data.annotation(), max_frequencies, min_damages, min_fractions
    )

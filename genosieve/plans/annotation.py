"""Annotation maintenance plans: stores, extracts, audits and updates of the known-variant databases."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from genosieve.analyses import clinvar_feed, known_variants
from genosieve.analyses.cohort import count_samples_per_variant
from genosieve.analyses.reanalysis import find_changed_findings
from genosieve.functions.annotations import first_gene
from genosieve.functions.text import stringify_array_columns
from genosieve.jobs.annotation_store import (
    write_annotation_store,
    write_gene_list_extract,
    write_screen,
)
from genosieve.jobs.clinvar_store import ClinvarStore
from genosieve.operators import annotation
from genosieve.plans.folder import DataFolder
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import resolve_output_path, write_table


def canonical_consequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consequences used by the filter: each variant's effect on its genes' canonical transcripts."""
    return annotation.canonical_consequences(
        DataFolder(spark, data_dir).table("consequences")
    )


def damage_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dbNSFP data used by the filter: prediction counts, the derived damage ratio and cohort frequencies."""
    return annotation.damage_predictions(DataFolder(spark, data_dir).table("dbnsfp"))


def clinvar_pathogenic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pathogenic ClinVar rows used by the filter, with a `gene` column for matching gene lists."""
    clinvar = DataFolder(spark, data_dir).table("clinvar")
    return stringify_array_columns(
        annotation.pathogenic_assertions(clinvar, first_gene("geneinfo").alias("gene"))
    )


def hgmd_disease_causing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease-causing HGMD rows used by the filter, with a `gene` column for matching gene lists."""
    return annotation.disease_mutations(
        DataFolder(spark, data_dir).table("hgmd"), col("symbol").alias("gene")
    )


def annotation_store_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Combine the four sources into a table partitioned by chromosome for reuse across filter runs, and return it."""
    sources = DataFolder(spark, data_dir, table_format=table_format).sources
    return stringify_array_columns(
        write_annotation_store(
            sources, resolve_output_path(spark, output, "annotation_store")
        ).rows
    )


def gene_list_annotation_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    list_name: str = "cardiac",
) -> DataFrame:
    """Write a reusable extract of each source for a gene list, and return row and variant counts per chromosome."""
    data = DataFolder(spark, data_dir)
    extract = write_gene_list_extract(
        data.sources,
        data.gene_list(list_name),
        resolve_output_path(spark, output, "extract"),
    )
    variant_dfs = (
        df.selectExpr(f"'{name}' AS table_name", *VARIANT_KEY)
        for name, df in extract.tables().items()
    )
    return (
        reduce(DataFrame.union, variant_dfs)
        .groupBy("table_name", "chromosome")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*VARIANT_KEY).alias("variants"),
        )
    )


def known_pathogenic_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined catalogue of the variants that are reportable according to ClinVar or HGMD."""
    data = DataFolder(spark, data_dir)
    return known_variants.build_known_catalogue(
        data.table("clinvar"), data.table("hgmd")
    )


def approx_known_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compact Bloom filter of known variants and return sample counts for the carried variants that match.

    The result includes every known carried variant and may contain a few false positives.
    """
    data = DataFolder(spark, data_dir)
    bloom_filter = write_screen(
        data.known(), resolve_output_path(spark, output, "known_screen")
    )
    return count_samples_per_variant(bloom_filter.apply(data.carried()))


def annotation_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate variant keys within each source, which cause row fan-out in reports."""
    return known_variants.find_duplicate_variants(DataFolder(spark, data_dir).sources)


def known_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known pathogenic variants that other evidence marks as benign or common. These are still reported."""
    data = DataFolder(spark, data_dir)
    return known_variants.find_source_conflicts(
        data.table("clinvar"), data.table("hgmd"), data.table("dbnsfp")
    )


def clinvar_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the ClinVar store, creating it if needed, and return the current assertions."""
    data = DataFolder(spark, data_dir)
    store = ClinvarStore(spark, resolve_output_path(spark, output, "clinvar_store"))
    if not store.exists():
        store.create(data.table("clinvar"))
    store.apply(data.table("clinvar_changes"))
    return stringify_array_columns(store.assertions())


def clinvar_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each assertion with its validity interval (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    history = clinvar_feed.build_assertion_history(
        data.table("clinvar"), data.table("clinvar_changes")
    )
    return write_table(history, resolve_output_path(spark, output, "clinvar_history"))


def clinvar_as_of_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carried variant's ClinVar status as of its file's call time, alongside its current status."""
    data = DataFolder(spark, data_dir)
    history = clinvar_feed.build_assertion_history(
        data.table("clinvar"), data.table("clinvar_changes")
    )
    return clinvar_feed.get_pathogenicity_at_call_time(
        data.carried(), data.deliveries, history
    )


def hgmd_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added, removed or changed in the latest HGMD release, for review before adopting it."""
    data = DataFolder(spark, data_dir)
    return known_variants.diff_releases(data.table("hgmd_previous"), data.table("hgmd"))


def reanalysis_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the variants added to or removed from each biospecimen's report after updating ClinVar and HGMD."""
    data = DataFolder(spark, data_dir)
    clinvar = data.sources.clinvar
    hgmd = data.sources.hgmd
    updated_clinvar = clinvar_feed.apply_changes(
        clinvar, clinvar_feed.get_latest_changes(data.table("clinvar_changes"))
    )
    previous_entries = known_variants.get_known_entries(
        clinvar, data.table("hgmd_previous")
    )
    return find_changed_findings(
        data.carried(),
        data.sources,
        previous_entries,
        known_variants.get_known_entries(updated_clinvar, hgmd),
    )

"""Follow-up analysis plans: variants missed by the filter and evidence for variants of uncertain significance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genosieve.analyses import blind_spots
from genosieve.analyses.cohort import with_sample_counts
from genosieve.analyses.diagnoses import classify_cases
from genosieve.analyses.evidence import gather_evidence, classify_findings
from genosieve.analyses.known_variants import get_known_entries
from genosieve.analyses.proximity import (
    find_nearest_known_variants,
    find_residue_support,
)
from genosieve.operators.filtering import filter_deleterious_calls, report_layout
from genosieve.plans.folder import DataFolder
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.working import resolve_output_path, write_table


def mosaic_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleterious variants with low but credible read support, called reference by the allele fraction cutoff."""
    data = DataFolder(spark, data_dir)
    return report_layout(
        filter_deleterious_calls(
            blind_spots.find_low_fraction_calls(data.records), data.annotation()
        )
    )


def unannotated_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carried variants omitted from reports for having no canonical consequence, with their overlapping genes."""
    data = DataFolder(spark, data_dir)
    return blind_spots.find_variants_without_canonical_consequence(
        data.carried(), data.table("consequences"), data.table("genes")
    )


def noncanonical_high_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare carried variants that are high impact only on non-canonical transcripts, which reports ignore."""
    data = DataFolder(spark, data_dir)
    return blind_spots.find_noncanonical_high_impact_variants(
        data.carried(), data.table("consequences")
    )


def missed_known_pathogenic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carried variants whose pathogenic assertion is missed due to its wording or a gene not listed first."""
    data = DataFolder(spark, data_dir)
    return blind_spots.find_missed_assertions(
        data.carried(), data.table("consequences"), data.table("clinvar")
    )


def nearest_known_pathogenic(
    spark: SparkSession, data_dir: str, radius: int = 1000
) -> DataFrame:
    """Measure how close each reported variant of uncertain significance is to known pathogenic variants."""
    data = DataFolder(spark, data_dir)
    return find_nearest_known_variants(
        data.deleterious(),
        get_known_entries(data.sources.clinvar, data.sources.hgmd),
        radius,
    )


def same_residue_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carried missense variants that alter the same residue as a different, known pathogenic variant."""
    data = DataFolder(spark, data_dir)
    return with_sample_counts(
        find_residue_support(data.table("consequences"), data.known()), data.carried()
    )


def clinical_evidence_classes(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each finding from benign to pathogenic using frequency, predictor, database and family evidence."""
    data = DataFolder(spark, data_dir, settings)
    return classify_findings(
        gather_evidence(data.records, data.sources, data.biospecimens, settings)
    )


def case_diagnoses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FilterSettings = DEFAULT_SETTINGS,
    list_name: str | None = None,
    gene_list: str | None = None,
    studies: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return each affected individual's diagnosis, with causal genes and the study's diagnostic yield.

    All genes and studies are included unless restricted by `list_name`, `gene_list` or `studies`.
    """
    data = DataFolder(spark, data_dir, settings)
    genes = data.chosen_genes(list_name, gene_list)
    findings = classify_findings(
        gather_evidence(data.records, data.sources, data.biospecimens, settings, genes),
        "gene_ids",
    )
    samples = (
        data.biospecimens
        if studies is None
        else data.biospecimens.filter(col("study_id").isin(list(studies)))
    )
    diagnoses = classify_cases(
        findings, data.table("gene_inheritance"), samples, data.sequenced()
    )
    return write_table(diagnoses, resolve_output_path(spark, output, "case_diagnoses"))

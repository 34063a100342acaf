"""Plans for inheritance and kinship analyses."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses import families
from genosieve.analyses.duplicates import find_duplicate_samples
from genosieve.analyses.findings import get_finding_carriers
from genosieve.analyses.relatedness import find_related_groups
from genosieve.analyses.zygosity import (
    HomozygousRunThresholds,
    find_homozygous_segments,
    summarize_homozygous_runs,
)
from genosieve.jobs.family_vcf import write_family_vcfs
from genosieve.plans.folder import DataFolder
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.working import resolve_output_path


def trio_de_novo(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find deleterious variants carried by a child but absent from both jointly called parents."""
    data = DataFolder(spark, data_dir, settings)
    return families.find_de_novo_variants(
        data.records, data.biospecimens, data.annotation(), settings
    )


def trio_compound_het(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pairs of deleterious variants in the same gene where a child inherited one from each parent."""
    data = DataFolder(spark, data_dir, settings)
    return families.find_compound_heterozygotes(
        data.records, data.biospecimens, data.annotation(), settings
    )


def trio_mendel_errors(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute Mendelian error rates per jointly called trio to detect sample swaps and misattributed parentage."""
    data = DataFolder(spark, data_dir, settings)
    return families.compute_mendelian_error_rates(
        families.extract_trio_calls(data.records, data.biospecimens, settings), settings
    )


def family_segregation(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether each deleterious variant segregates with the disease within its family."""
    data = DataFolder(spark, data_dir, settings)
    return families.analyze_segregation(
        get_finding_carriers(data.deleterious()), data.biospecimens, data.sequenced()
    )


def finding_lineage(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each deleterious variant through the pedigree to the earliest ancestor who carries it."""
    data = DataFolder(spark, data_dir, settings)
    return families.trace_carrier_ancestry(
        get_finding_carriers(data.deleterious()), data.biospecimens
    )


def family_vcf_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one VCF and one pedigree file per family, for family analysis tools, and return the VCFs' sites."""
    data = DataFolder(spark, data_dir, settings)
    return write_family_vcfs(
        data.records,
        data.biospecimens,
        resolve_output_path(spark, output, "families"),
        settings,
    )


def homozygosity_runs(
    spark: SparkSession,
    data_dir: str,
    rules: HomozygousRunThresholds = HomozygousRunThresholds(),
) -> DataFrame:
    """Measure each genome's extent of long runs of homozygosity, which suggest consanguinity and a recessive cause."""
    return summarize_homozygous_runs(
        find_homozygous_segments(DataFolder(spark, data_dir).carried(), rules), rules
    )


def approx_duplicate_samples(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find pairs of biospecimens that likely come from the same individual, based on variant overlap."""
    return find_duplicate_samples(DataFolder(spark, data_dir).carried(), min_similarity)


def related_sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of biospecimens linked by shared rare variants, which reveal relatives the sample sheet doesn't show."""
    data = DataFolder(spark, data_dir)
    return find_related_groups(data.carried(), data.biospecimens)

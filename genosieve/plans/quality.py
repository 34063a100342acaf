"""Quality control (QC) plans."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses import quality
from genosieve.analyses.cohort import (
    compute_allele_counts,
    find_likely_artifacts,
    get_variant_copies,
)
from genosieve.analyses.contamination import estimate_contamination
from genosieve.analyses.summaries import compute_assay_quantiles
from genosieve.analyses.zygosity import (
    compute_heterozygote_balance,
    with_allele_balance,
)
from genosieve.plans.folder import DataFolder


def call_adjustment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of original versus allele-fraction-adjusted genotypes for each variant caller."""
    data = DataFolder(spark, data_dir)
    return quality.build_genotype_confusion_matrix(
        quality.extract_biallelic_calls(data.records), data.deliveries
    )


def file_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard QC metrics for each loaded file."""
    return quality.compute_file_metrics(DataFolder(spark, data_dir).carried())


def file_qc_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose QC metrics are outliers among files of the same assay."""
    data = DataFolder(spark, data_dir)
    return quality.find_metric_outliers(
        quality.compute_file_metrics(data.carried()), data.deliveries
    )


def sex_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sex inferred from X chromosome calls with the sample sheet to detect sample swaps."""
    data = DataFolder(spark, data_dir)
    return quality.infer_sex(data.carried(), data.biospecimens)


def sample_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cross-sample contamination per file, which lowers allele fractions and causes false heterozygotes."""
    data = DataFolder(spark, data_dir)
    return estimate_contamination(data.carried(), data.records)


def hardy_weinberg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each variant for excess heterozygosity and skewed allele balance to detect mapping artifacts."""
    data = DataFolder(spark, data_dir)
    cohort_size = data.sequenced().count()
    balance = compute_heterozygote_balance(
        compute_allele_counts(get_variant_copies(data.carried()), cohort_size),
        cohort_size,
    )
    return with_allele_balance(balance, data.carried())


def redelivery_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each redelivered file with the biospecimen's previous file to detect swaps before replacing results."""
    data = DataFolder(spark, data_dir)
    loaded_deliveries = data.deliveries.join(
        data.records.select("file_id").distinct(), "file_id", "left_semi"
    )
    return quality.compute_delivery_concordance(data.carried(), loaded_deliveries)


def recurrent_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sequencing artifacts: variants classified as rare that recur across the cohort."""
    data = DataFolder(spark, data_dir)
    return find_likely_artifacts(data.carried(), data.sequenced().count())


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate read depth and allele fraction quantiles per assay to guide threshold selection."""
    data = DataFolder(spark, data_dir)
    return compute_assay_quantiles(data.carried(), data.deliveries)

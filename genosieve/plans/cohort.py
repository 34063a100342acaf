"""Plans for cohort-level counts and statistical tests."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses.cohort import (
    compute_allele_counts,
    run_burden_test,
    get_gene_carriers,
    get_variant_copies,
)
from genosieve.analyses.summaries import (
    estimate_distinct_variants,
    build_study_sketches,
)
from genosieve.plans.folder import DataFolder
from genosieve.storage.working import resolve_output_path, write_table


def cohort_variant_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the cohort's carrier counts and allele frequencies per variant."""
    data = DataFolder(spark, data_dir)
    counts = compute_allele_counts(
        get_variant_copies(data.carried()), data.sequenced().count()
    )
    return write_table(counts, resolve_output_path(spark, output, "variant_counts"))


def gene_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene for an excess of deleterious variant carriers in affected versus unaffected individuals."""
    data = DataFolder(spark, data_dir)
    return run_burden_test(
        get_gene_carriers(data.deleterious()), data.biospecimens, data.sequenced()
    )


def approx_study_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per study and return approximate distinct variant counts, per study and overall."""
    data = DataFolder(spark, data_dir)
    sketches = build_study_sketches(data.carried(), data.biospecimens)
    return estimate_distinct_variants(
        write_table(sketches, resolve_output_path(spark, output, "study_sketches"))
    )

"""Model fitting plans: pathogenicity, call quality, allele fractions, ancestry and association."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses.cohort import get_gene_carriers
from genosieve.analyses.quality import extract_biallelic_calls
from genosieve.analyses.relatedness import build_relatedness_edges
from genosieve.models.ancestry import assign_ancestry
from genosieve.models.association import (
    run_association_test,
    with_covariates,
    with_kin_group,
)
from genosieve.models.call_quality import (
    build_call_examples,
    fit_call_quality,
    score_calls,
)
from genosieve.models.components import compute_principal_components
from genosieve.models.markers import MarkerPanel
from genosieve.models.mixture import fit_mixtures, build_read_count_histogram
from genosieve.models.pathogenicity import (
    fit_pathogenicity,
    build_predictor_examples,
    score_variants,
)
from genosieve.plans.folder import DataFolder
from genosieve.session import run_concurrently
from genosieve.storage.working import materialize, resolve_output_path


def pathogenicity_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a pathogenicity model to replace the predictor vote ratio, and score every dbNSFP variant."""
    data = DataFolder(spark, data_dir)
    examples = materialize(
        build_predictor_examples(data.table("dbnsfp"), data.table("clinvar"))
    )
    model = fit_pathogenicity(examples)
    model.save(spark, resolve_output_path(spark, output, "pathogenicity_model.json"))
    return score_variants(examples, model)


def call_quality_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts VCF filter failures, and score every call, including unfiltered ones."""
    examples = build_call_examples(DataFolder(spark, data_dir).records)
    model = fit_call_quality(examples)
    model.save(spark, resolve_output_path(spark, output, "call_quality_model.json"))
    return score_calls(examples, model)


def allele_fraction_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit noise, heterozygous and homozygous components per caller to calibrate the allele fraction threshold."""
    data = DataFolder(spark, data_dir)
    return fit_mixtures(
        build_read_count_histogram(
            extract_biallelic_calls(data.records), data.deliveries
        )
    )


def ancestry_components(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Compute each biospecimen's principal components from common variants to check for case/control stratification."""
    data = DataFolder(spark, data_dir)
    samples = materialize(data.sequenced())
    return compute_principal_components(
        MarkerPanel.of(data.carried(), samples.count()), samples, count
    )


def ancestry_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each biospecimen's ancestry group from its variants to fill missing labels and verify reported ones."""
    data = DataFolder(spark, data_dir)
    samples = materialize(data.carried().select("biospecimen_id").dropna().distinct())
    enrolled = data.biospecimens.join(samples, "biospecimen_id", "left_semi")
    return assign_ancestry(MarkerPanel.of(data.carried(), samples.count()), enrolled)


def adjusted_gene_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test gene-disease associations, adjusting for ancestry, sex, study, and reported and cryptic relatedness."""
    data = DataFolder(spark, data_dir)
    carriers, samples, components = run_concurrently(
        spark,
        lambda: materialize(get_gene_carriers(data.deleterious())),
        lambda: with_kin_group(
            data.biospecimens, build_relatedness_edges(data.carried())
        ),
        lambda: materialize(ancestry_components(spark, data_dir)),
    )
    return run_association_test(
        carriers, *with_covariates(samples.filter("affected IS NOT NULL"), components)
    )

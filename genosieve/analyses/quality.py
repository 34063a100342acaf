"""Quality control for files, samples and variant callers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
)

from genosieve.functions.genotypes import copies_by_fraction, passed_filters
from genosieve.operators.calls import first_sample_calls
from genosieve.operators.joins import skew_join
from genosieve.operators.ordered import (
    exact_median,
    max_before,
    time_block,
    with_running_aggregates,
)
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.working import checkpoint, materialize

OUTLIER_METRICS = ("variants", "ti_tv_ratio", "het_hom_ratio", "mean_dp")
# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826


def with_delivery_label(
    df: DataFrame, deliveries: DataFrame, label_col: str
) -> DataFrame:
    """Join `label_col` from the delivery log on `file_id`, using "unknown" for null labels and unmatched files."""
    return skew_join(
        df, deliveries.select("file_id", label_col), ["file_id"], "left"
    ).fillna("unknown", [label_col])


def extract_biallelic_calls(
    records: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the first sample's call from each unsplit biallelic record, including non-carrier calls."""
    return first_sample_calls(records, settings).filter(
        "NOT split_from_multi_allelic AND size(alternate_alleles) = 1"
    )


def build_genotype_confusion_matrix(
    calls: DataFrame, deliveries: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a per-caller confusion matrix of called genotypes against those derived from the allele fraction."""
    called_as_expr = """
        CASE WHEN coalesce(array_min(calls), -1) < 0 OR exists(calls, called -> called IS NULL) THEN 'missing'
             WHEN array_max(calls) = 0 THEN 'hom_ref'
             WHEN array_min(calls) > 0 THEN 'hom_alt'
             ELSE 'het'
        END AS called_as"""
    copies = copies_by_fraction(col("variant_allele_fraction"), settings.min_fraction)
    adjusted_genotype = coalesce(
        get(lit(["hom_ref", "het", "hom_alt"]), copies), lit("no_fraction")
    )
    file_counts = calls.groupBy(
        "file_id", expr(called_as_expr), adjusted_genotype.alias("adjusted_to")
    ).count()
    matrix = (
        with_delivery_label(file_counts, deliveries, "caller")
        .groupBy("caller", "called_as", "adjusted_to")
        .agg(F.sum("count").alias("records"))
    )
    return matrix.withColumn(
        "caller_share",
        col("records") / F.sum("records").over(Window.partitionBy("caller")),
    )


def compute_file_metrics(
    carrier_calls: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute variant and SNV counts, Ti/Tv and het/hom ratios, read depth and filter pass rate per file.

    Calls are pre-aggregated by read depth, so the exact median needs only each file's depth histogram.
    """
    is_single_base = "octet_length(reference) = 1 AND octet_length(alternate) = 1"
    substitution = expr(
        f"CASE WHEN {is_single_base} THEN translate(concat(reference, alternate), 'acgt', 'ACGT') END"
    )
    copies = copies_by_fraction(col("variant_allele_fraction"), settings.min_fraction)
    depth_histogram = (
        carrier_calls.withColumns({"change": substitution, "copies": copies})
        .groupBy("file_id", "dp")
        .agg(
            count("*").alias("calls"),
            expr("count_if(change IN ('AG', 'GA', 'CT', 'TC')) AS transitions"),
            expr(
                "count_if(change IN ('AC', 'CA', 'AT', 'TA', 'CG', 'GC', 'GT', 'TG')) AS transversions"
            ),
            expr("count_if(copies < 2) AS heterozygous"),
            expr("count_if(copies = 2) AS homozygous"),
            count_if(passed_filters(col("filters"))).alias("passed"),
        )
    )
    metric_exprs = (
        "sum(calls) AS variants",
        "sum(transitions + transversions) AS snvs",
        "try_divide(sum(transitions), sum(transversions)) AS ti_tv_ratio",
        "try_divide(sum(heterozygous), sum(homozygous)) AS het_hom_ratio",
        "sum(dp * calls) / sum(calls) FILTER (WHERE dp IS NOT NULL) AS mean_dp",
        "percentile(dp, 0.5, calls) AS median_dp",
        "sum(passed) / sum(calls) AS pass_share",
    )
    return depth_histogram.groupBy("file_id").agg(*map(expr, metric_exprs))


def find_metric_outliers(
    metrics: DataFrame, deliveries: DataFrame, z_threshold: float = 3.5
) -> DataFrame:
    """Find `compute_file_metrics` values over `z_threshold` robust standard deviations from the exact assay median."""
    group_cols = ["assay", "metric"]
    metric_cols = [col(name).cast("double").alias(name) for name in OUTLIER_METRICS]
    per_file = with_delivery_label(metrics, deliveries, "assay")
    values = checkpoint(
        per_file.unpivot(
            ["file_id", "assay"], metric_cols, "metric", "metric_value"
        ).dropna()
    )
    deviations = checkpoint(
        skew_join(
            values,
            exact_median(values, group_cols, "metric_value", "assay_median"),
            group_cols,
        ).withColumn("deviation", expr("abs(metric_value - assay_median)"))
    )
    z_scores = skew_join(
        deviations,
        exact_median(deviations, group_cols, "deviation", "spread"),
        group_cols,
    ).selectExpr(
        "file_id",
        "metric",
        "assay",
        "metric_value",
        "assay_median",
        f"try_divide(metric_value - assay_median, {MAD_TO_SIGMA}D * spread) AS robust_z",
    )
    return z_scores.filter(F.abs("robust_z") > z_threshold)


def infer_sex(
    carrier_calls: DataFrame,
    biospecimens: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    min_calls: int = 4,
    min_female_het_rate: float = 0.2,
) -> DataFrame:
    """Infer each biospecimen's sex from X chromosome heterozygosity and flag mismatches with the sample sheet."""
    copies = copies_by_fraction(col("variant_allele_fraction"), settings.min_fraction)
    chr_x_stats = (
        carrier_calls.filter("chromosome IN ('X', 'x')")
        .groupBy("biospecimen_id")
        .agg(
            count(copies).alias("x_calls"),
            avg((copies < 2).cast("int")).alias("het_share"),
        )
    )
    inferred_sex = when(col("het_share") < min_female_het_rate, "male").otherwise(
        "female"
    )
    return (
        biospecimens.join(chr_x_stats, "biospecimen_id", "left")
        .withColumn("inferred_sex", when(col("x_calls") >= min_calls, inferred_sex))
        .selectExpr(
            "biospecimen_id",
            "coalesce(x_calls, 0) AS x_calls",
            "het_share",
            "inferred_sex",
            "sex AS reported_sex",
            "CASE WHEN sex IN ('male', 'female') THEN sex != inferred_sex END AS mismatch",
        )
    )


def compute_delivery_concordance(
    carrier_calls: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute variant concordance between each biospecimen's consecutive files, ordered by `called_at`.

    Each file appears in at most two comparisons, so cost is linear in the number of files per biospecimen.
    """
    order_cols = ["called_at", "file_id"]
    sample_files = checkpoint(
        deliveries.filter("biospecimen_id IS NOT NULL").select(
            "biospecimen_id", *order_cols
        )
    )
    with_previous = with_running_aggregates(
        sample_files,
        ["biospecimen_id"],
        order_cols,
        time_block("called_at"),
        previous=max_before(struct(*order_cols)),
    )
    candidate_pairs = with_previous.selectExpr(
        "file_id", "previous.file_id AS previous_file_id", "biospecimen_id"
    )
    pairs = materialize(candidate_pairs.dropna())
    pair_files = pairs.selectExpr(
        "file_id AS later_file_id",
        "explode(array(file_id, previous_file_id)) AS file_id",
    )
    counts = (
        skew_join(carrier_calls, pair_files, ["file_id"])
        .groupBy("later_file_id", *VARIANT_KEY)
        .agg(
            expr("bool_or(file_id = later_file_id) AS now"),
            expr("bool_or(file_id != later_file_id) AS before"),
        )
        .groupBy(col("later_file_id").alias("file_id"))
        .agg(
            expr("count_if(now AND before) AS shared"),
            expr("count_if(NOT before) AS gained"),
            expr("count_if(NOT now) AS lost"),
        )
    )
    pair_stats = pairs.join(counts, "file_id", "left").fillna(0)
    return pair_stats.selectExpr(
        "*", "try_divide(shared, shared + gained + lost) AS concordance"
    )

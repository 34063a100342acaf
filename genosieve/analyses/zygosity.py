"""Zygosity analyses: excess heterozygosity, allele balance and runs of homozygosity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from genosieve.functions.statistics import log_factorials
from genosieve.functions.variants import is_autosomal
from genosieve.operators.joins import skew_join
from genosieve.operators.ordered import (
    max_before,
    position_block,
    sum_before,
    with_running_aggregates,
)
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import materialize


@dataclass(frozen=True)
class HomozygousRunThresholds:
    """Site count, length, gap and site density thresholds for calling a run of homozygosity."""

    min_sites: int = 25
    min_length: int = 1_000_000
    max_gap: int = 1_000_000
    max_bases_per_site: int = 50_000


def compute_heterozygote_balance(
    allele_counts: DataFrame, cohort_size: int, max_p_value: float = 0.01
) -> DataFrame:
    """Compare each autosomal variant's heterozygote count with its Hardy-Weinberg expectation.

    Takes the output of `cohort.compute_allele_counts`. `inbreeding` is 1 - observed / expected, or null at
    monomorphic sites. `p_value` is the exact probability of at least the observed number of heterozygotes.
    `excess` flags p-values below `max_p_value`, which indicate reads mismapped from a similar genomic region.
    Such artifacts are only detectable when several homozygotes are expected.
    """
    autosomal = materialize(allele_counts.filter(is_autosomal()))
    join_keys = ["allele_count", "homozygous"]
    with_p_values = skew_join(
        autosomal,
        _with_excess_p_value(autosomal.select(*join_keys).distinct(), cohort_size),
        join_keys,
    )
    return with_p_values.selectExpr(
        *VARIANT_KEY,
        "carriers - homozygous AS heterozygous",
        f"2 * allele_frequency * (1 - allele_frequency) * {cohort_size} AS expected_heterozygous",
        "1 - try_divide(heterozygous, expected_heterozygous) AS inbreeding",
        "p_value",
        f"p_value < {max_p_value}D AS excess",
    )


def with_allele_balance(
    het_balance: DataFrame,
    carried_calls: DataFrame,
    min_heterozygous: int = 30,
    max_deviation: float = 0.1,
) -> DataFrame:
    """Add `het_fraction`, the mean allele fraction of each variant's heterozygous calls, and an `artifact` flag.

    Mismapped reads also shift this mean away from 0.5, which takes far fewer samples to detect than a homozygote
    deficit. A variant is flagged if it shows either excess heterozygosity or allelic imbalance.
    """
    het_calls = carried_calls.filter(is_autosomal() & (col("copies") == 1))
    mean_fractions = het_calls.groupBy(*VARIANT_KEY).agg(
        avg("variant_allele_fraction").alias("het_fraction")
    )
    is_imbalanced = (col("heterozygous") >= min_heterozygous) & (
        F.abs(col("het_fraction") - 0.5) > max_deviation
    )
    is_artifact = col("excess") | is_imbalanced.eqNullSafe(True)
    return het_balance.join(mean_fractions, list(VARIANT_KEY), "left").withColumn(
        "artifact", is_artifact
    )


def _with_excess_p_value(counts: DataFrame, cohort_size: int) -> DataFrame:
    """Add `p_value`, the probability of at most `homozygous` homozygotes under random mating (Levene, 1949).

    Terms more than 10 standard deviations from the largest term are negligible at double precision and are skipped.
    """
    bounds = counts.selectExpr(
        "*",
        f"bigint(allele_count / {4 * max(cohort_size, 1)} * allele_count) AS expected",
        "bigint(10 * sqrt(expected)) + 30 AS reach",
        f"greatest(0, allele_count - {cohort_size}, least(homozygous, expected) - reach) AS lowest",
        "least(homozygous, expected + reach) AS highest",
    )
    log_numerator = log_factorials(
        f"{cohort_size}, allele_count, {2 * cohort_size} - allele_count"
    )
    log_denominator = log_factorials(
        f"{2 * cohort_size}, pairs, allele_count - 2 * pairs, {cohort_size} - allele_count + pairs"
    )
    probability = exp(
        log_numerator - log_denominator + expr("(allele_count - 2 * pairs) * ln(2)")
    )
    terms = bounds.withColumn("pairs", explode(sequence("lowest", "highest")))
    return terms.groupBy(*counts.columns).agg(
        least(F.sum(probability), lit(1.0)).alias("p_value")
    )


def find_homozygous_segments(
    carried_calls: DataFrame,
    thresholds: HomozygousRunThresholds = HomozygousRunThresholds(),
) -> DataFrame:
    """Find each biospecimen's autosomal homozygous segments, split at heterozygous sites and gaps over `max_gap`.

    A site is heterozygous if any of its calls is. This is a gaps-and-islands problem: the running count of
    breaks serves as the segment ID.
    """
    partition_keys = ["biospecimen_id", "chromosome"]
    ordering_args = (["start"], position_block("start"))
    sites = materialize(
        carried_calls.filter(is_autosomal() & col("biospecimen_id").isNotNull())
        .groupBy(*partition_keys, "start")
        .agg(expr("min(nullif(copies, 0)) = 1 AS heterozygous"))
        .filter("heterozygous IS NOT NULL")
    )
    with_breaks = with_running_aggregates(
        sites, partition_keys, *ordering_args, previous=max_before(col("start"))
    ).selectExpr(
        *sites.columns,
        f"int(heterozygous OR start - coalesce(previous, start) > {thresholds.max_gap}) AS breaks",
    )
    with_break_counts = with_running_aggregates(
        materialize(with_breaks),
        partition_keys,
        *ordering_args,
        earlier_breaks=sum_before(col("breaks")),
    )
    return (
        with_break_counts.filter("NOT heterozygous")
        .groupBy(*partition_keys, expr("earlier_breaks + breaks AS stretch"))
        .agg(
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            count("*").alias("sites"),
        )
        .drop("stretch")
    )


def summarize_homozygous_runs(
    segments: DataFrame, thresholds: HomozygousRunThresholds = HomozygousRunThresholds()
) -> DataFrame:
    """Summarize homozygous sites and `runs` (segments that meet the thresholds) per biospecimen.

    Sparse calls, such as those from a gene panel, yield no runs regardless of parental relatedness.
    """
    run_condition = f"sites >= {thresholds.min_sites} AND bases BETWEEN {thresholds.min_length} AND sites * {thresholds.max_bases_per_site}"
    flagged_segments = segments.selectExpr(
        "*", "last_start - first_start + 1 AS bases", f"{run_condition} AS is_run"
    )
    return flagged_segments.groupBy("biospecimen_id").agg(
        expr("sum(sites) AS homozygous_sites"),
        expr("max(sites) AS most_in_a_row"),
        expr("count_if(is_run) AS runs"),
        expr("sum(if(is_run, bases, 0)) AS run_bases"),
    )

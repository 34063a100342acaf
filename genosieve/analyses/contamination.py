"""Maximum likelihood estimation of each file's cross-sample contamination fraction (based on Jun et al., 2012).

At a common variant, the sample and contaminant genotypes are both unknown, with priors from the population frequency.
Their mixture gives the alternate read fraction. Every carried site is used regardless of its apparent genotype,
because contamination itself makes homozygous sites look heterozygous.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when

from genosieve.functions.genotypes import informative_reads
from genosieve.functions.variants import is_autosomal
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings

# Upper bound of the grid search, which uses 1% steps. Above 50%, the contaminant and sample would swap roles.
MAX_PERCENT = 50
READ_ERROR_RATE = 0.005
# Cap on read depth per site. Above it, the allele fraction varies more from bias than from sampling noise.
MAX_READS = 100
# Mixture weight for an artifact site with an arbitrary fraction, so that one outlier cannot dominate the estimate.
ARTIFACT_WEIGHT = 1e-3


def estimate_contamination(
    carried: DataFrame,
    files: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    min_reads: int = 10,
    min_sites: int = 5,
    max_contamination: float = 0.05,
    min_support: float = 3.0,
) -> DataFrame:
    """Return usable `sites`, estimated `foreign_share`, `support` and `contaminated` for each `file_id` in `files`.

    `support` is the log-likelihood ratio of the estimate against no contamination. A file is flagged if the estimate
    exceeds `max_contamination` with at least `min_support`; the flag is null with fewer than `min_sites` sites. For a
    file with no usable sites, the estimate, support and flag are all null.
    """
    is_usable = (
        is_autosomal()
        & col("max_gnomad_topmed").between(0.05, 0.95)
        & col("variant_allele_fraction").between(0, 1)
        & (informative_reads("ad") >= min_reads)
    )
    sites = carried.filter(is_usable).select(
        "file_id",
        col("max_gnomad_topmed").alias("frequency"),
        col("variant_allele_fraction").alias("seen"),
        least(informative_reads("ad"), lit(MAX_READS)).alias("reads"),
    )
    log_likelihoods = (
        sites.hint("rebalance")
        .selectExpr("*", f"explode(sequence(0, {MAX_PERCENT})) AS percent")
        .groupBy("file_id", "percent")
        .agg(
            count("*").alias("sites"),
            expr(f"sum({_log_likelihood_sql(settings)}) AS fit"),
        )
    )
    estimates = log_likelihoods.groupBy("file_id").agg(
        F.max("sites").alias("sites"),
        expr("max_by(percent, struct(fit, -percent)) / 100 AS foreign_share"),
        expr("max(fit) - max(if(percent = 0, fit, NULL)) AS support"),
    )
    is_contaminated = (col("foreign_share") > max_contamination) & (
        col("support") >= min_support
    )
    flagged = estimates.withColumn(
        "contaminated", when(col("sites") >= min_sites, is_contaminated)
    )
    return (
        files.select("file_id")
        .distinct()
        .join(flagged, "file_id", "left")
        .fillna(0, ["sites"])
    )


def _log_likelihood_sql(settings: FilterSettings) -> str:
    """Build SQL for the log-likelihood of a site's reads, conditional on meeting the carrier allele fraction threshold."""
    priors = (
        "(1 - frequency) * (1 - frequency)",
        "2 * frequency * (1 - frequency)",
        "frequency * frequency",
    )

    def likelihood_sql(fraction: str) -> str:
        return (
            f"pow({fraction}, reads * seen) * pow(1 - {fraction}, reads * (1 - seen))"
        )

    likelihood_terms = [f"{ARTIFACT_WEIGHT}D * {likelihood_sql('seen')}"]
    carrier_terms = []
    for sample_gt, contam_gt in product(range(3), repeat=2):
        fraction = f"({READ_ERROR_RATE}D + {0.5 - READ_ERROR_RATE}D * ({sample_gt} + {contam_gt - sample_gt} * percent / 100))"
        prior = f"{priors[sample_gt]} * {priors[contam_gt]}"
        z_score = f"({fraction} - {settings.min_fraction}D) * sqrt(reads / ({fraction} * (1 - {fraction})))"
        likelihood_terms.append(f"{prior} * {likelihood_sql(fraction)}")
        # A logistic function with this slope approximates the normal CDF to within 0.01.
        carrier_terms.append(f"{prior} / (1 + exp(-1.702D * {z_score}))")
    return f"ln(({' + '.join(likelihood_terms)}) / ({' + '.join(carrier_terms)}))"

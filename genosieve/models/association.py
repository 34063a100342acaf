"""Gene-level disease association tests, adjusted for covariates, study and kinship.

The null model regresses disease status on the covariates once, stratified by study. Each gene then needs only sums over
its carriers for a score test whose variance allows correlated outcomes among relatives (generalised estimating
equations; Liang and Zeger, 1986). Correlation between relatives in different studies is added unadjusted, which is
conservative.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, when

from genosieve.analyses.relatedness import with_group_id
from genosieve.models.linear import gram_matrix, vector_sum
from genosieve.models.strata import fit_within_studies
from genosieve.operators.joins import skew_join
from genosieve.session import run_concurrently
from genosieve.storage.working import checkpoint, materialize

MAX_KIN_CORRELATION = 0.95

_COUNT_COLUMNS = ("case_carriers", "control_carriers", "expected_cases")
_RESULT_SCHEMA = "symbol string, case_carriers long, control_carriers long, expected_cases double, z double, p_value double"


def with_kin_group(samples: DataFrame, genetic_links: DataFrame) -> DataFrame:
    """Add `group_id`, the connected component of samples linked by a declared `family_id` or by `genetic_links`."""
    members = samples.select("family_id", "biospecimen_id").dropna()
    representatives = members.groupBy("family_id").agg(
        F.min("biospecimen_id").alias("target")
    )
    family_links = skew_join(members, representatives, ["family_id"]).selectExpr(
        "biospecimen_id AS source", "target"
    )
    return with_group_id(samples, family_links.union(genetic_links))


def with_covariates(
    samples: DataFrame, components: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return `samples` with ancestry components and sex indicators added, and the names of those columns."""
    indicators = {
        f"is_{sex}": col("sex").eqNullSafe(sex).cast("double")
        for sex in ("male", "female")
    }
    pc_columns = [name for name in components.columns if name.startswith("pc")]
    return samples.join(components, "biospecimen_id").withColumns(indicators), [
        *pc_columns,
        *indicators,
    ]


def run_association_test(
    carriers: DataFrame, samples: DataFrame, covariates: list[str]
) -> DataFrame:
    """Return each gene's carrier counts, expected cases under the null model, `z` and two-sided `p_value`.

    `samples` must have `biospecimen_id`, a non-null `affected`, `study_id`, the kinship `group_id` and the covariates.
    `z` and `p_value` are null when study and covariates fully determine carrier status. Both use the normal
    approximation, so they are imprecise for genes with few carriers. `corrected_p_value` is Bonferroni-corrected for
    the number of genes tested.
    """
    width = len(covariates)
    # An array containing null is a non-null join key, so samples without a study form their own stratum.
    inputs = samples.select(
        "biospecimen_id",
        "affected",
        "group_id",
        array("study_id").alias("study"),
        *covariates,
    )
    fitted, inverse_information = fit_within_studies(materialize(inputs), covariates)
    kin = materialize(
        fitted.groupBy("study", "group_id").agg(
            vector_sum("design", width).alias("kin_design"),
            expr("sum(spread) AS kin_spread"),
            expr("sum(spread * spread) AS variance"),
        )
    )
    family_stats = fitted.groupBy("group_id").agg(
        expr(
            "pow(sum(residual / spread), 2) - sum(pow(residual / spread, 2)) AS pair_products"
        ),
        expr("(count(*) - 1) * sum(pow(residual / spread, 2)) AS if_all_alike"),
    )
    per_gene, kin_gram, (correlation,) = run_concurrently(
        samples.sparkSession,
        partial(
            _aggregate_gene_statistics,
            skew_join(carriers, fitted, ["biospecimen_id"]),
            kin,
            width,
        ),
        partial(gram_matrix, kin, "kin_design", width),
        family_stats.agg(
            expr("coalesce(try_divide(sum(pair_products), sum(if_all_alike)), 0)")
        ).first,
    )
    score_test = partial(
        _score_tests,
        inverse_information,
        kin_gram,
        min(max(correlation, 0.0), MAX_KIN_CORRELATION),
    )
    results = checkpoint(per_gene.mapInPandas(score_test, _RESULT_SCHEMA))
    bonferroni = col("p_value") * results.agg(count("p_value")).scalar()
    return results.withColumn(
        "corrected_p_value", when(bonferroni > 1, 1.0).otherwise(bonferroni)
    )


def _aggregate_gene_statistics(
    carriers: DataFrame, kin: DataFrame, width: int
) -> DataFrame:
    """Aggregate the per-gene inputs to `_score_tests`, with variances adjusted for each study's carrier `share`."""
    study_stats = kin.groupBy("study").agg(
        expr("sum(variance) AS study_variance"),
        expr("sum(kin_spread * kin_spread) AS study_kin_variance"),
        vector_sum("kin_design", width, "kin_spread").alias("study_design"),
    )
    carrier_stats = carriers.groupBy("symbol", "study", "group_id").agg(
        expr("count_if(affected) AS case_carriers"),
        expr("count_if(NOT affected) AS control_carriers"),
        expr("sum(score) AS expected_cases"),
        expr("sum(spread * spread) AS own_variance"),
        expr("sum(spread) AS spread"),
        vector_sum("design", width, "spread").alias("own_design"),
    )
    per_kin = materialize(skew_join(carrier_stats, kin, ["study", "group_id"]))
    totals = (
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        vector_sum("own_design", width).alias("own_design"),
    )
    per_study = per_kin.groupBy("symbol", "study").agg(
        *totals,
        expr("sum(own_variance) AS own_variance"),
        expr("sum(spread * kin_spread) AS overlap"),
        vector_sum("kin_design", width, "spread").alias("kin_design"),
    )
    per_gene = (
        skew_join(per_study, study_stats, ["study"])
        .withColumn("share", expr("own_variance / study_variance"))
        .withColumn(
            "kin_design",
            expr(
                "zip_with(kin_design, study_design, (own, rest) -> own - share * rest)"
            ),
        )
        .groupBy("symbol")
        .agg(
            *totals,
            expr("sum(own_variance * (1 - share)) AS own_variance"),
            expr(
                "sum(share * (2 * overlap - share * study_kin_variance)) AS due_to_study"
            ),
            vector_sum("kin_design", width).alias("kin_design"),
        )
    )
    kin_totals = per_kin.groupBy("symbol", "group_id").agg(
        F.sum("spread").alias("spread")
    )
    unadjusted = kin_totals.groupBy("symbol").agg(
        expr("sum(spread * spread) AS unadjusted")
    )
    return per_gene.join(unadjusted, "symbol").withColumn(
        "kin_variance", expr("unadjusted - due_to_study")
    )


def _score_tests(
    inverse_information: np.ndarray,
    kin_gram: np.ndarray,
    correlation: float,
    frames: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for genes in frames:
        own_design = np.stack(genes["own_design"])
        kin_design = np.stack(genes["kin_design"])
        # Adjust both variances for the part of carrier status explained by the covariates.
        slopes = own_design @ inverse_information
        independent_var = genes["own_variance"] - (slopes * own_design).sum(axis=1)
        fully_correlated_var = genes["kin_variance"] + (
            slopes * (slopes @ kin_gram - 2 * kin_design)
        ).sum(axis=1)
        variance = (
            1 - correlation
        ) * independent_var + correlation * fully_correlated_var
        z = (genes["case_carriers"] - genes["expected_cases"]) / np.sqrt(
            variance.where(independent_var > 1e-6)
        )
        result = genes[["symbol", *_COUNT_COLUMNS]]
        yield result.assign(z=z, p_value=(z.abs() / math.sqrt(2)).map(math.erfc))

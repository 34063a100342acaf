"""Stratified logistic regression with one intercept per study, scalable to any number of studies.

The intercepts are never stored in a matrix. Centring the covariates within each study eliminates the intercepts from
the Newton system, leaving one equation per covariate. Each intercept update is a single division in a DataFrame.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from genosieve.errors import ConvergenceError
from genosieve.models.linear import vector_sum
from genosieve.operators.joins import skew_join
from genosieve.storage.working import materialize

MAX_ITERATIONS = 60
# The fit has converged when another step would reduce the deviance by less than this.
TOLERANCE = 1e-3
# Keeps the log odds finite in a study with only cases or only controls.
PSEUDO_COUNT = 1e-6


def fit_within_studies(
    samples: DataFrame, covariates: Sequence[str]
) -> tuple[DataFrame, np.ndarray]:
    """Fit the model and return `samples` with fitted values, and the inverse information matrix of the covariates.

    `samples` must have `affected`, a non-null `study` and the covariates. The output adds the disease probability
    (`score`), its `residual` and Bernoulli standard deviation (`spread`), and `design`: the covariates centred within
    each study and scaled by `spread`.
    """
    width = len(covariates)
    odds = f"(count_if(affected) + {PSEUDO_COUNT}D) / (count_if(NOT affected) + {PSEUDO_COUNT}D)"
    current = skew_join(
        samples,
        samples.groupBy("study").agg(expr(f"ln({odds}) AS log_odds")),
        ["study"],
    )
    for _ in range(MAX_ITERATIONS):
        fitted = materialize(_with_design(current, covariates))
        scales = ("residual / spread", *(f"design[{i}]" for i in range(width)))
        intercept_gain, *sums = fitted.agg(
            expr("sum(residual * study_step)"),
            *(vector_sum("design", width, scale) for scale in scales),
        ).first()
        gradient, *information = np.nan_to_num(np.array(sums, float))
        inverse_information = np.linalg.pinv(information, rcond=1e-10, hermitian=True)
        step = inverse_information @ gradient
        if (intercept_gain or 0) + gradient @ step < TOLERANCE:
            return fitted, inverse_information
        update_expr = " + ".join(
            f"design[{i}] * {delta}D" for i, delta in enumerate(step.tolist())
        )
        current = fitted.selectExpr(
            *samples.columns,
            f"log_odds + study_step + ({update_expr}) / spread AS log_odds",
        )
    raise ConvergenceError(
        f"the model of disease did not settle in {MAX_ITERATIONS} steps"
    )


def _with_design(samples: DataFrame, covariates: Sequence[str]) -> DataFrame:
    scored = samples.selectExpr(
        "*",
        "1 / (1 + exp(-log_odds)) AS score",
        "int(affected) - score AS residual",
        "sqrt(greatest(score * (1 - score), 1e-12D)) AS spread",
    )
    means = ", ".join(
        f"sum(spread * spread * {name}) / sum(spread * spread)" for name in covariates
    )
    study_stats = scored.groupBy("study").agg(
        expr(f"array({means}) AS means"),
        expr("sum(residual) / sum(spread * spread) AS study_step"),
    )
    design = ", ".join(
        f"spread * ({name} - means[{i}])" for i, name in enumerate(covariates)
    )
    return skew_join(scored, study_stats, ["study"]).selectExpr(
        "* EXCEPT (means)", f"array({design}) AS design"
    )

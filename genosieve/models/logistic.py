"""Logistic regression, fitted with MLlib and scored as a single column expression.

Scoring through an ML pipeline allocates several vectors per row. Inlining the coefficients keeps scoring within
Spark's generated code.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from genosieve.functions.variants import AUTOSOMES
from genosieve.storage.locations import Location
from genosieve.storage.working import checkpoint

RIDGE_PENALTY = 0.001


def is_held_out() -> Column:
    """Flag even autosomes as the holdout set. Splitting by chromosome keeps neighbouring variants in the same set."""
    return expr(f"chromosome IN {AUTOSOMES[1::2]}")


@dataclass(frozen=True)
class LogisticModel:
    """Fitted logistic regression coefficients, on the log-odds scale.

    Attributes:
        slopes: the coefficient of each numeric column.
        effects: the coefficients of each categorical column, indexed by level.
    """

    intercept: float
    slopes: dict[str, float]
    effects: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        numeric: Sequence[str] = (),
        levels: Mapping[str, int] | None = None,
        ridge_penalty: float = RIDGE_PENALTY,
    ) -> "LogisticModel":
        """Fit a model to rows with a `label`, a `weight`, and numeric and categorical feature columns.

        `numeric` lists the numeric columns, and `levels` maps each categorical column to its number of levels.

        One pseudo-observation per label is added, with weight 0.5 and all-zero features. This weak prior keeps the
        model defined when the data has only one class or is empty.
        """
        levels = levels or {}
        terms = [
            *numeric,
            *(
                f"{name} = {level}"
                for name, count in levels.items()
                for level in range(count)
            ),
        ]
        observed = examples.selectExpr(
            "label",
            "weight",
            f"array({', '.join(f'double({term})' for term in terms)}) AS x",
        )
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "int(id)", "0.5D", f"array_repeat(0D, {len(terms)})"
        )
        training = checkpoint(observed.union(prior).hint("rebalance")).withColumn(
            "features", array_to_vector("x")
        )
        model = LogisticRegression(weightCol="weight", regParam=ridge_penalty).fit(
            training
        )
        coefficients = iter(model.coefficients.toArray().tolist())
        slopes = dict(zip(numeric, coefficients))
        return cls(
            model.intercept,
            slopes,
            {name: list(islice(coefficients, n)) for name, n in levels.items()},
        )

    def score(self) -> Column:
        """Return the predicted probability of label 1 as the column `score`."""
        terms = [
            f"{self.intercept}D",
            *(f"{slope}D * {name}" for name, slope in self.slopes.items()),
        ]
        terms += [
            f"array({'D, '.join(map(str, effects))}D)[{name}]"
            for name, effects in self.effects.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)}))) AS score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model from a JSON file written by `save`."""
        return cls(**json.loads(Location(spark, path).read_text()))

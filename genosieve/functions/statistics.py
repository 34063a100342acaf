"""Numeric helpers for statistical tests."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, factorial, lit, ln, when


def log_factorial(n: Column) -> Column:
    """Compute ln(n!) to double precision, using the exact factorial for n <= 20 and Stirling's series otherwise."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = (x + 0.5) * ln(x) - x + math.log(2 * math.pi) / 2 + series
    return when(n <= 20, ln(factorial(n.cast("int")))).otherwise(stirling)


def log_factorials(values_sql: str) -> Column:
    """Sum ln(n!) over a comma-separated list of SQL expressions."""
    return aggregate(
        expr(f"array({values_sql})"), lit(0.0), lambda acc, n: acc + log_factorial(n)
    )


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)

"""Special functions as Spark column expressions.

Spark SQL has no log-gamma function. These expressions stay JVM-side, so the
purchase and spend models evaluate their likelihoods inside ordinary
projections and aggregations.

Log-gamma refers to its argument many times, so callers add the arguments as
columns first (``with_lgamma``): each reference is then a plain column and
the expression stays small for the optimizer and code generator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
# lgamma(z) = lgamma(z + SHIFT) - ln(z (z+1) ... (z+SHIFT-1)), then Stirling at z + SHIFT.
_SHIFT = 10


def _stirling(w: Column) -> Column:
    """Stirling series for ln Gamma(w); absolute error below 1e-13 for w >= 10."""
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (
        F.lit(1.0 / 12.0)
        - inv2 * (F.lit(1.0 / 360.0) - inv2 * (F.lit(1.0 / 1260.0) - inv2 * F.lit(1.0 / 1680.0)))
    )
    return (w - 0.5) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + series


def lgamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0 (null for null input). Pass a column reference."""
    product = z
    for k in range(1, _SHIFT):
        product = product * (z + k)
    return _stirling(z + _SHIFT) - F.log(product)


def with_lgamma(df: DataFrame, arguments: dict[str, Column]) -> DataFrame:
    """Add one ln Gamma column per named argument, in two small projections."""
    staged = df.select("*", *[arg.alias(f"_lgarg_{name}") for name, arg in arguments.items()])
    return staged.select(
        *df.columns, *[lgamma(F.col(f"_lgarg_{name}")).alias(name) for name in arguments]
    )


def log_add_exp(a: Column, b: Column) -> Column:
    """ln(exp(a) + exp(b)) without overflow."""
    hi = F.greatest(a, b)
    lo = F.least(a, b)
    return hi + F.log1p(F.exp(lo - hi))

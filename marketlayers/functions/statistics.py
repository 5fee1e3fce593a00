"""Regression aggregates that return null on constant input, avoiding errors and numerical noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    pearson = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(_varies(x) & _varies(y), pearson)


def slope(y: str, x: str) -> Column:
    """Return the OLS slope of `y` on `x`, fitted with an intercept, or null if `x` is constant."""
    return when(_varies(x), try_divide(covar_pop(x, y), var_pop(x)))

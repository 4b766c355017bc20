"""Null-safe least-squares and correlation aggregates.

Each is a combination of partial aggregates (``avg``, ``covar_pop``, ``var_pop``), so it merges
map-side before any shuffle. A constant regressor gives null instead of a division error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair(y: Column, x: Column) -> tuple[Column, Column]:
    both = y.isNotNull() & x.isNotNull()
    return F.when(both, y.cast("double")), F.when(both, x.cast("double"))


def ols_slope(y: Column, x: Column) -> Column:
    """Slope of the least-squares line y = a + b x; null if x is constant or has < 2 points."""
    yy, xx = _pair(y, x)
    vx = F.var_pop(xx)
    return F.when(vx > 0, F.covar_pop(yy, xx) / vx)


def ols_intercept(y: Column, x: Column) -> Column:
    """Intercept of the least-squares line y = a + b x; null when the slope is."""
    yy, xx = _pair(y, x)
    vx = F.var_pop(xx)
    return F.when(vx > 0, F.avg(yy) - F.covar_pop(yy, xx) / vx * F.avg(xx))


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation; null if either side is constant."""
    yy, xx = _pair(y, x)
    vx, vy = F.var_pop(xx), F.var_pop(yy)
    return F.when((vx > 0) & (vy > 0), F.covar_pop(yy, xx) / F.sqrt(vx * vy))

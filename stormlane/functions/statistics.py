"""Aggregates and estimators that return null, rather than an error or NaN, on insufficient or constant data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName, column, to_indicator


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows, from 0 to 1, where the condition is true. Null counts as false."""
    return F.avg(to_indicator(condition))


def percent_where(condition: Column, weight: Column | None = None) -> Column:
    """Return the percentage of rows where the condition is true. ``weight`` is an optional frequency weight."""
    if weight is None:
        return 100 * F.count_if(condition) / F.count("*")
    return 100 * F.sum(to_indicator(condition) * weight) / F.sum(weight)


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there."""
    x, y = column(x), column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = varies(x) & varies(y) & ~F.isnan(corr) & corr.isNotNull()
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(corr, F.lit(1.0))))


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(F.pow(error, 2)))


def wilson_interval(
    rate: ColumnOrName, trials: ColumnOrName, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a rate."""
    rate = column(rate)
    trials = column(trials).cast("double")
    z_sq_over_n = z * z / trials
    centre = (rate + z_sq_over_n / 2) / (1 + z_sq_over_n)
    margin = (
        z * F.sqrt((rate * (1 - rate) + z_sq_over_n / 4) / trials) / (1 + z_sq_over_n)
    )
    return F.when(rate == 0, 0.0).otherwise(centre - margin), F.when(
        rate == 1, 1.0
    ).otherwise(centre + margin)

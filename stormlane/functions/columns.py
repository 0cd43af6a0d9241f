"""General-purpose column expressions that never raise under ANSI mode."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from typing import ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str
# An aggregate function, such as ``sum``, ``min`` or ``max``, that can be reapplied to its own partial results.
Aggregate = Callable[[str], Column]
P = ParamSpec("P")


def reusable(build: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder for hashable arguments, since every step of building a Column calls the JVM."""
    cached_build = functools.lru_cache(maxsize=512, typed=True)(build)

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        try:
            hash((*args, *kwargs.values()))
        except TypeError:
            return build(*args, **kwargs)
        return cached_build(*args, **kwargs)

    return wrapper


@reusable
def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_columns(terms: Iterable[Column]) -> Column:
    return functools.reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


@reusable
def all_present(*names: str) -> Column:
    return all_of(F.col(name).isNotNull() for name in names)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def build_agg_columns(measures: Mapping[str, Aggregate]) -> list[Column]:
    """Apply each column's aggregate function and alias the result to the original column name."""
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def with_expensive_columns(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns like ``withColumns``, but stop Spark from inlining them into every filter that uses them."""
    computed_df = df.withColumn(
        "_costly", F.explode(F.array(F.struct(*alias_columns(values))))
    )
    return computed_df.withColumns(
        {name: column(f"_costly.{name}") for name in values}
    ).drop("_costly")


@reusable
def finite(number: ColumnOrName) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    number = column(number)
    return F.when(F.abs(number) < math.inf, number)


@reusable
def positive(number: ColumnOrName) -> Column:
    """Return the number if it is greater than zero, otherwise null."""
    number = column(number)
    return F.when(number > 0, number)


@reusable
def clipped(number: ColumnOrName, least: float, greatest: float) -> Column:
    """Clamp the number to ``[least, greatest]``, preserving nulls."""
    number = column(number)
    return (
        F.when(number < least, float(least))
        .when(number > greatest, float(greatest))
        .otherwise(number)
    )


@reusable
def or_default(value: ColumnOrName, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = F
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return F.lit(default) if case_expr is F else case_expr.otherwise(default)


def map_values(
    key: ColumnOrName, values: Mapping[object, object], default: object = None
) -> Column:
    """Look up a key in a small constant mapping."""
    key = column(key)
    return case_when(
        ((key == map_key, value) for map_key, value in values.items()), default
    )


def bucketize(
    number: ColumnOrName, upper_bounds: Mapping[str, float], default_label: str
) -> Column:
    """Return the first label whose upper bound exceeds the number, otherwise ``default_label`` (also for null)."""
    number = column(number)
    return case_when(
        ((number < bound, label) for label, bound in upper_bounds.items()),
        default_label,
    )


def rounded_product(amount: ColumnOrName, *factors: Column | Decimal) -> Column:
    """Multiply an integer amount by decimal factors and round half away from zero, without floating-point error."""
    product = column(amount).cast("decimal(19,0)")
    for factor in factors:
        product = product * F.lit(factor).cast("decimal(5,3)")
    return F.round(product)


def rounded_weighted_sum(weights: Mapping[str, Decimal], digits: int) -> Column:
    """Return a weighted sum of columns, rounded half away from zero in decimal arithmetic.

    Values that overflow the decimal type have no fractional part to round and are summed as doubles.
    """
    decimal_sum = sum_columns(
        F.col(name).try_cast("decimal(30,18)") * F.lit(weight)
        for name, weight in weights.items()
    )
    double_sum = sum_columns(
        F.col(name) * float(weight) for name, weight in weights.items()
    )
    return F.coalesce(
        F.round(decimal_sum, digits).cast("double"), F.round(double_sum, digits)
    )


def deterministic_random(seed: int, *values: ColumnOrName) -> Column:
    """Hash the seed and values to a pseudo-random number in [0, 1), independent of partitioning and row order."""
    num_buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(num_buckets)) / num_buckets

"""Means, ratios and correlations that preserve precision on scale-2 decimals and guard against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotrisk.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a scale-2 decimal to integer hundredths, which can be summed exactly and cheaply."""
    return (as_column(amount) * 100).cast("bigint")


def divide_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 for a zero denominator, as is conventional for classification metrics."""
    return F.coalesce(divide_or_null(numerator, denominator), F.lit(0.0))


def weighted_count_if(condition: Column, weight_col: str | None = None) -> Column:
    """Aggregate function: count the rows that match ``condition``, weighted by ``weight_col`` if given."""
    return (
        F.zeroifnull(F.sum(F.when(condition, F.col(weight_col))))
        if weight_col
        else F.count_if(condition)
    )


def mean_from_totals(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean of scale-2 decimals from their sum and count, or null if there are no values.

    This is a single division of two integers, so mathematically equal means produce identical doubles.
    """
    return divide_or_null(as_column(total) * 100, as_column(count) * 100)


def mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return the unrounded mean of scale-2 decimals. ``avg`` would round it to six places."""
    return mean_from_totals(F.sum(amount), F.count(amount))


def rounded_mean(amount: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the decimal mean, rounded once, half away from zero."""
    return F.round(F.try_divide(F.sum(amount), F.count(amount)), scale).cast(
        f"decimal(10,{scale})"
    )


def is_non_constant(col: ColumnOrName) -> Column:
    """Aggregate function: return whether the values differ. The variance of equal doubles may not be exactly 0."""
    return F.min(col) < F.max(col)


def correlation(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    both_not_null = as_column(col1).isNotNull() & as_column(col2).isNotNull()
    x, y = (
        F.when(both_not_null, as_column(col).cast("double")) for col in (col1, col2)
    )
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )

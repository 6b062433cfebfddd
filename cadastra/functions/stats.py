"""Aggregate Column helpers.

Quantiles are exact and interpolate linearly between order statistics (the usual
``quantile_cont`` definition). They are partial aggregates: each task folds its rows
into value -> count maps before the shuffle, so repeated values never travel twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_


def median(c) -> Column:
    return F.percentile(col_(c), F.lit(0.5))


def median_of_few(c) -> Column:
    """``median`` for groups of a few rows, such as the lines of one sale: a short list costs less than a map of counts."""
    values = F.sort_array(F.collect_list(col_(c)))
    n = F.size(values)
    return F.when(n > 0, 0.5 * F.get(values, F.floor((n - 1) / 2).cast("int")) + 0.5 * F.get(values, F.floor(n / 2).cast("int")))


def quantile(c, p: float) -> Column:
    return F.percentile(col_(c), F.lit(float(p)))


def quantiles(c, probs: list[float]) -> Column:
    """Array of exact interpolated quantiles, one pass over the group."""
    return F.percentile(col_(c), F.array(*[F.lit(float(p)) for p in probs]))


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def share(cond: Column) -> Column:
    """Share of rows where ``cond`` holds (NULL counts as false)."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def most_frequent(c) -> Column:
    """Most frequent non-null value, ties broken by the smallest value."""
    return F.mode(col_(c), deterministic=True)

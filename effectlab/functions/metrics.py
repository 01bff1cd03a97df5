"""Aggregate expressions for model errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(actual: Column | str, predicted: Column | str, *, skip_nulls: bool = False) -> Column:
    """Root mean squared error as one aggregate expression.

    By default a null prediction makes the result null, so rows are never dropped silently;
    ``skip_nulls=True`` averages over the non-null errors only. No rows give null.
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    err = a.cast("double") - p
    value = F.sqrt(F.avg(err * err))
    if skip_nulls:
        return value
    return F.when(F.count(err) == F.count(F.lit(1)), value)


def report_round(c: Column, digits: int = 6) -> Column:
    """Round a double for a report; adding 0.0 turns -0.0 into 0.0."""
    return F.round(c, digits) + F.lit(0.0)

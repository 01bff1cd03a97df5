"""One-month-ahead forecasts by exponential smoothing, for many monthly series at once."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.operators.nowcast import month_number

#: Weights of the latest month that are tried.
WEIGHTS = tuple(i / 10 for i in range(1, 11))


def smoothed(series: np.ndarray, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """Forecasts of months 0 to n from a series of n months; the first is NaN.

    Each is made with the weight that has forecast the earlier months best (least sum of squared errors; of sums
    within a billionth of the least, the smallest weight), so no forecast depends on its own or later months.
    """
    tried = np.sort(np.asarray(weights, float))
    out = np.full(len(series) + 1, np.nan)
    level, errors = np.full(len(tried), float(series[0])), np.zeros(len(tried))
    for month in range(1, len(series) + 1):
        out[month] = level[np.argmax(errors <= errors.min() * (1 + 1e-9))]
        if month < len(series):
            errors += (series[month] - level) ** 2
            level = tried * series[month] + (1 - tried) * level
    return out


def monthly_forecasts(events: DataFrame, group: str, day: str, value: str, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(group, month_start, n_events, total, forecast) from each group's first month to the month after the last of all.

    Months without events count as 0; the month to come has null `n_events` and `total`. Events without a day take no part.
    Events are added up per month first, so a group reaches its task as one row a month.
    """
    monthly = events.filter(F.col(day).isNotNull()).groupBy(group, month_number(F.col(day)).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).alias("total"))
    last = monthly.agg(F.max("month")).first()[0]

    def extend(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["month"].min())
        n, total = (np.zeros(last - first + 1, np.int64) for _ in range(2))
        n[rows["month"] - first], total[rows["month"] - first] = rows["n"], rows["total"]
        return pd.DataFrame({
            group: rows[group].iloc[0], "month_start": [date(m // 12, m % 12 + 1, 1) for m in range(first, last + 2)],
            "n_events": pd.array([*n, None], "Int64"), "total": pd.array([*total, None], "Int64"), "forecast": smoothed(total, weights)})

    kind = events.schema[group].dataType.simpleString()
    out = monthly.groupBy(group).applyInPandas(extend, f"`{group}` {kind}, month_start date, n_events bigint, total bigint, forecast double")
    return out.withColumn("forecast", F.nanvl("forecast", F.lit(None).cast("double")))

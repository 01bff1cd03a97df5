"""How many events of recent months are still to be reported, judged by how earlier months filled up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.parse import DAY_MICROS
from effectlab.operators.joins import lookup_join


def month_number(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _growth(reported: DataFrame) -> DataFrame:
    """(age, factor): how much a month of that age still grows, from rows (age, delay, n) of reported events.

    No event is reported later than now, so its delay is at most its month's age. The events with delays below
    k in months of age k or more are therefore all with delays below k less all in months younger than k: two
    running sums over one row a month replace a comparison of every month with every delay.
    """
    ends = reported.select("n", F.inline(F.array(
        F.struct(F.col("delay").alias("age"), F.lit(1).alias("delayed")), F.struct(F.col("age"), F.lit(0).alias("delayed")))))
    ages = ends.groupBy("age").agg(F.sum(F.col("n") * F.col("delayed")).alias("arrived"),
                                   F.sum(F.col("n") * (1 - F.col("delayed"))).alias("in_month"))
    by_age = Window.orderBy("age")  # one row a month of age
    known = F.sum(F.col("arrived") - F.col("in_month")).over(by_age.rowsBetween(Window.unboundedPreceding, -1))
    grown = ages.select("age", F.when(known > 0, F.log1p(F.col("arrived") / known)).otherwise(0.0).alias("log_growth"))
    later = by_age.rowsBetween(1, Window.unboundedFollowing)
    return grown.select("age", F.exp(F.coalesce(F.sum("log_growth").over(later), F.lit(0.0))).alias("factor"))


def nowcast(events: DataFrame, group: str, day: str, recorded: str, as_of: date) -> DataFrame:
    """(group, month_start, n_reported, n_expected, n_final) of every month before `as_of` that has events.

    `events` has one row per event: its day and when it was first recorded. `n_reported` counts what had been recorded
    before `as_of` (midnight UTC), `n_final` everything. `n_expected` is `n_reported` times the growth that months have
    shown from this month's age on. Later records never change the first two. Rows without a day or record time are left out.
    """
    if as_of.day != 1:
        raise ValueError("as_of must be the first day of a month")
    now = as_of.year * 12 + as_of.month - 1
    recorded_day = F.date_from_unix_date(F.floor(F.unix_micros(recorded) / F.lit(DAY_MICROS)).cast("int"))
    month, recorded_month = month_number(F.col(day)), month_number(recorded_day)
    cells = events.filter(F.col(recorded).isNotNull()).select(
        group, F.trunc(day, "month").alias("month_start"), (F.lit(now - 1) - month).alias("age"),
        F.greatest(recorded_month - month, F.lit(0)).alias("delay"), (recorded_month < now).alias("reported"))
    cells = cells.filter("age >= 0").groupBy(group, "month_start", "age", "delay", "reported").agg(F.count(F.lit(1)).alias("n"))
    factors = _growth(cells.filter("reported").groupBy("age", "delay").agg(F.sum("n").alias("n")))
    months = cells.groupBy(group, "month_start", "age").agg(
        F.sum(F.when(F.col("reported"), F.col("n")).otherwise(0)).cast("bigint").alias("n_reported"),
        F.sum("n").cast("bigint").alias("n_final"))
    months = lookup_join(months, factors, "age", {"factor": "factor"}, level="age")
    return months.select(group, "month_start", "n_reported",
                         (F.col("n_reported") * F.coalesce("factor", F.lit(1.0))).alias("n_expected"), "n_final")

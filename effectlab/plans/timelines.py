"""Reports on events over time: past states, episodes of fighting, late reports and forecasts.

Each is a function of (spark, source folder), like those in :mod:`effectlab.plans.queries`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.functions.metrics import rmse
from effectlab.functions.parse import parse_event_day
from effectlab.functions.text import blank_to_null
from effectlab.operators import episodes, forecast, nowcast, state_history
from effectlab.plans import presets as P
from effectlab.plans.queries import rounded
from effectlab.plans.study import FatalityStudy
from effectlab.sources.tables import read_table


def event_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state that an event has been in, corrections included, with the period in which it held.

    The rows whose period covers a moment are the current events as they stood then, so an earlier result can be
    reproduced as of its date. The history table is written.
    """
    study = FatalityStudy(spark, source_dir, with_changes=True)
    feed = read_table(spark, source_dir, P.CHANGES)
    return study.base.table("state_history", lambda: state_history.state_history(
        study.raw().select(*P.EVENT_COLUMNS), feed, key=P.ID, version_at=P.RECORDED))


def conflict_episodes(spark: SparkSession, source_dir: str, *, max_gap: int = 30) -> DataFrame:
    """Episodes of fighting between the same two opponents in a country, with their length and deaths.

    An episode ends when more than `max_gap` days pass without an event. It doesn't matter which opponent is named first.
    """
    events = FatalityStudy(spark, source_dir).facts().select(
        "country", parse_event_day("event_date").alias("day"), P.TARGET, *[blank_to_null(c).alias(c) for c in ("actor1", "actor2")])
    events = events.dropna(subset=["actor1", "actor2"]).select(
        "country", F.least("actor1", "actor2").alias("actor_a"), F.greatest("actor1", "actor2").alias("actor_b"), "day", P.TARGET)
    found = episodes.episodes(events, ("country", "actor_a", "actor_b"), "day", P.TARGET, max_gap=max_gap)
    return found.withColumnRenamed("total", "total_fatalities")


def nowcast_late_reports(spark: SparkSession, source_dir: str, *, as_of: date = date(2019, 1, 1)) -> DataFrame:
    """Events per country and month as reported before `as_of`, as expected once late reports are in, and as known now.

    An event counts by its first version.
    """
    text = F.struct(P.RECORDED, "country", F.col("event_date").isNull().alias("undated"), "event_date")
    first = FatalityStudy(spark, source_dir).raw().filter(F.col(P.RECORDED).isNotNull()).groupBy(P.ID).agg(F.min(text).alias("first"))
    first = first.select("first.*").select("country", P.RECORDED, parse_event_day("event_date").alias("day"))
    return nowcast.nowcast(first, "country", "day", P.RECORDED, as_of)


def forecast_country_fatalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per country and month beside the forecast made a month before, and the forecast of the month to come."""
    study = FatalityStudy(spark, source_dir)
    return study.base.table("forecasts", lambda: forecast.monthly_forecasts(
        study.facts().select("country", parse_event_day("event_date").alias("day"), P.TARGET), "country", "day", P.TARGET,
    ).withColumnRenamed("total", P.TARGET))


def country_forecast_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of each country's past forecasts, beside that of expecting the month before to repeat itself."""
    before = F.lag(P.TARGET).over(Window.partitionBy("country").orderBy("month_start"))
    past = forecast_country_fatalities(spark, source_dir).withColumn("before", before).filter(
        F.col("before").isNotNull() & F.col(P.TARGET).isNotNull())
    return rounded(past.groupBy("country").agg(F.count(F.lit(1)).alias("n_months"), rmse(P.TARGET, "forecast").alias("rmse_forecast"),
                                               rmse(P.TARGET, "before").alias("rmse_last_month")))

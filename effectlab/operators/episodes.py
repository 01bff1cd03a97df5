"""Episodes: runs of events of the same key with no long quiet spell between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def episodes(events: DataFrame, keys: tuple[str, ...], day: str, value: str, *, max_gap: int = 30) -> DataFrame:
    """(keys, episode, start_day, end_day, n_events, total) of every episode, numbered from 1 in order of time.

    An episode goes on as long as each event comes at most `max_gap` days after the one before. `total` sums
    the non-null values, 0 if there are none. Events without a day take no part; null keys are equal. Events are
    first added up per key and day, so the busiest key has one row a day however many events it has.
    """
    if max_gap < 0:
        raise ValueError("max_gap must not be negative")
    daily = events.filter(F.col(day).isNotNull()).groupBy(*keys, F.col(day).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("bigint")).alias("_total"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    starts = F.coalesce(F.date_diff("_day", F.lag("_day").over(by_day)) > max_gap, F.lit(True))
    numbered = daily.select("*", starts.alias("_starts"))
    numbered = numbered.select("*", F.count_if("_starts").over(by_day).cast("int").alias("episode"))
    return numbered.groupBy(*keys, "episode").agg(
        F.min("_day").alias("start_day"), F.max("_day").alias("end_day"), F.sum("_n").cast("bigint").alias("n_events"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("total"))

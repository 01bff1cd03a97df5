"""What happened before: sums over the days that precede each point in time.

Events are first added up per key and day, so that the busiest key has one row a day however many
events it has. A window over days then sums them; events are never joined with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_sums(events: DataFrame, points: DataFrame, keys: tuple[str, ...], day: str, value: str, *,
                  days: int = 365) -> DataFrame:
    """(keys, day, n, total) for each different key and day of `points`.

    `n` and `total` are the number of `events` of the same keys and the sum of their `value`, over the
    `days` days before, the day itself left out. Events and points without a day take no part; null keys match
    null keys. A null value adds nothing; no events give 0.
    """
    happened = events.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("bigint")).alias("_total"))
    asked = points.select(*keys, day).distinct()
    daily = happened.select("*", F.lit(False).alias("_asked")).unionByName(
        asked.select("*", F.lit(True).alias("_asked")), allowMissingColumns=True).filter(F.col(day).isNotNull())
    before = Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(-days, -1)
    return daily.select(*keys, day, "_asked", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("bigint").alias(name)
                                               for c, name in (("_n", "n"), ("_total", "total"))]).filter("_asked").drop("_asked")


def with_history(rows: DataFrame, events: DataFrame, keys: tuple[str, ...], day: str, value: str, names: tuple[str, str], *,
                 days: int = 365) -> DataFrame:
    """`rows` plus the two columns of :func:`trailing_sums` under the given names; null where a row has no day."""
    sums = trailing_sums(events, rows, keys, day, value, days=days)
    sums = sums.select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate((*keys, day))],
                       F.col("n").alias(names[0]), F.col("total").alias(names[1]))
    match = F.lit(True)
    for i, k in enumerate(keys):
        match = match & rows[k].eqNullSafe(sums[f"_h{i}"])
    match = match & (rows[day] == sums[f"_h{len(keys)}"])
    return rows.join(sums, match, "left").drop(*[f"_h{i}" for i in range(len(keys) + 1)])

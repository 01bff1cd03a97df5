"""Versioned rows: reduce repeated deliveries of an entity to its current version.

Most entities are delivered once. Their rows are current as they are, so a count of the rows of each key
tells them from the others, however many, and only those others are brought together. Of these, exact repeats are collapsed
first, with map-side partial aggregation, so copies never travel whole; the distinct versions are then
partitioned by the entity key, and windows over each key pick the latest version and count versions. Those
groups are as small as an entity's version count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.operators.key_marks import mark_keys


def row_hash(columns) -> Column:
    """A 64-bit hash of the columns' values. The hash function skips nulls, so these are marked."""
    return F.xxhash64(*[e for c in columns for e in (F.col(c), F.col(c).isNull())])


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys of more than one row."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_times")).filter("_times > 1").select(key)


def version_summary(rows: DataFrame, key: str = "event_id", order: str = "recorded_at",
                    value: str | None = "fatalities", without: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: its latest version's columns plus version statistics.

    Columns added: ``n_rows`` (all rows), ``n_versions`` (distinct rows, nulls equal),
    ``n_values`` (distinct non-null `value`), ``first_at`` / ``last_at`` (smallest and largest
    `order`), and ``conflicted``: different rows share the largest `order`, so the key has no
    single current version. Exact repeats count once everywhere except ``n_rows``.

    Columns in `without` are left out of the result. They still tell versions apart, by a 64-bit hash that
    travels in their place, which spares shuffling long texts.
    """
    cols = [c for c in rows.columns if c not in without]
    rows = mark_keys(rows, repeated_keys(rows, key), key, "_repeated")
    once, rows = rows.filter(~F.col("_repeated")).select(*cols), rows.filter("_repeated").drop("_repeated")
    one = F.lit(1).cast("bigint")
    once = once.select(*cols, one.alias("n_rows"), one.alias("n_versions"), F.col(order).alias("first_at"), F.col(order).alias("last_at"),
                       *([F.col(value).isNotNull().cast("bigint").alias("n_values")] if value else []), F.lit(False).alias("conflicted"))
    if without:
        rows = rows.select(*cols, row_hash(without).alias("_left_out"))
    # Exact copies are counted map-side before any shuffle, so even a group of copies holding
    # a large share of the rows never reaches one task whole; only distinct versions are then
    # partitioned by the key for the windows.
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = Window.partitionBy(key)
    latest_first = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    stats = [
        F.sum("_copies").over(by_key).alias("n_rows"),
        F.count(F.lit(1)).over(by_key).alias("n_versions"),
        F.min(order).over(by_key).alias("first_at"),
        F.max(order).over(by_key).alias("last_at"),
        F.rank().over(latest_first).alias("_rank"),
        F.row_number().over(latest_first).alias("_rn"),
    ]
    if value is not None:
        # Distinct values among an entity's versions: bounded by its version count.
        stats.append(F.size(F.collect_set(value).over(by_key)).cast("bigint").alias("n_values"))
    ranked = distinct.select(*cols, *stats)
    n_latest = F.count_if(F.col("_rank") == 1).over(by_key)
    out_stats = ["n_rows", "n_versions", "first_at", "last_at"] + (["n_values"] if value else [])
    latest = ranked.select("*", (n_latest > 1).alias("conflicted")).filter(F.col("_rn") == 1)
    return once.unionByName(latest.select(*cols, *out_stats, "conflicted"))


def current_versions(summary: DataFrame, columns: list[str]) -> DataFrame:
    """Keys with a single latest version: that row's `columns` plus ``n_versions``."""
    return summary.filter(~F.col("conflicted")).select(*columns, "n_versions")


def conflicted_keys(summary: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys whose latest versions disagree, with their version count and latest time."""
    return summary.filter(F.col("conflicted")).select(key, "n_versions", "last_at")


def duplicate_report(summary: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys delivered more than once, with how their versions differ."""
    return summary.filter(F.col("n_rows") >= 2).select(
        key, "n_rows", F.col("n_versions").alias("n_distinct"),
        F.col("n_values").alias("n_fatality_values"),
        F.col("first_at").alias("first_recorded_at"),
        F.col("last_at").alias("last_recorded_at"), "conflicted")

"""Merging a corrections feed into a table of current rows.

Each change is classified against the current row of its entity: ``orphan`` when there is no
current row, ``stale`` when it is not later than the current version, else ``applied``.
Applied changes of one entity are folded in order of (changed_at, change_id): an update sets
each field it carries (non-null), a delete removes the entity for good. Folding is one
aggregation per entity (the last non-null value of each field), so no entity's changes are
ever collected into a list, and the result is the same however often it is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.operators.joins import MAX_BROADCAST_ROWS
from effectlab.operators.key_marks import mark_keys

#: Fields an update may carry.
UPDATE_FIELDS = ("fatalities", "event_type", "notes")


def normalized_kind(c: str = "change_kind"):
    """Change kind compared after trimming spaces, ignoring case."""
    return F.lower(F.trim(F.col(c)))


def classify_changes(current: DataFrame, feed: DataFrame, *, key: str = "event_id",
                     version_at: str = "recorded_at", change_id: str = "change_id",
                     changed_at: str = "changed_at", kind: str = "change_kind") -> DataFrame:
    """Every distinct change with ``kind`` normalised, ``copies`` and ``status``."""
    once = feed.groupBy(change_id).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in feed.columns if c != change_id])
    versions = mark_keys(current.select(key, F.col(version_at).alias("_version_at")), feed.select(key), key, "_named") \
        .filter("_named").drop("_named")
    joined = once.join(versions, key, "left")
    status = (F.when(F.col("_version_at").isNull(), F.lit("orphan"))
               .when(~(F.col(changed_at) > F.col("_version_at")), F.lit("stale"))
               .otherwise(F.lit("applied")))
    return joined.select(*[c for c in once.columns if c != kind],
                         normalized_kind(kind).alias("kind"), status.alias("status"))


def fold_changes(classified: DataFrame, *, key: str = "event_id", change_id: str = "change_id",
                 changed_at: str = "changed_at", fields: tuple[str, ...] = UPDATE_FIELDS) -> DataFrame:
    """Per entity with applied changes: deleted flag, last value of each field, change stats."""
    applied = classified.filter((F.col("status") == "applied") & F.col("kind").isin("update", "delete"))
    order = F.struct(F.col(changed_at), F.col(change_id))
    is_update = F.col("kind") == "update"
    aggs = [F.max((F.col("kind") == "delete").cast("int")).alias("_deleted"),
            F.max(changed_at).alias("last_change_at"),
            F.count(F.lit(1)).alias("n_changes")]
    for f in fields:
        aggs.append(F.max_by(F.col(f), F.when(is_update & F.col(f).isNotNull(), order)).alias(f"_new_{f}"))
    return applied.groupBy(key).agg(*aggs)


def apply_changes(current: DataFrame, feed: DataFrame, *, key: str = "event_id",
                  version_at: str = "recorded_at", fields: tuple[str, ...] = UPDATE_FIELDS,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Current rows with applied updates, deleted entities removed, plus ``last_change_at``
    and ``n_changes`` (0 when none). Rows that no change names are passed on without a shuffle."""
    folded = fold_changes(classify_changes(current, feed, key=key, version_at=version_at),
                          key=key, fields=fields)
    folded = folded.withColumnRenamed(key, "_k")
    marked = mark_keys(current, feed, key, "_named")
    named, others = marked.filter("_named").drop("_named"), marked.filter(~F.col("_named")).drop("_named")
    joined = named.join(folded, named[key] == folded["_k"], "left")
    out = []
    for c in current.columns:
        out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c))
    merged = joined.filter(F.coalesce(F.col("_deleted"), F.lit(0)) == 0).select(
        *out, F.col("last_change_at"),
        F.coalesce(F.col("n_changes"), F.lit(0)).cast("bigint").alias("n_changes"))
    return merged.unionByName(others.select(
        "*", F.lit(None).cast(merged.schema["last_change_at"].dataType).alias("last_change_at"),
        F.lit(0).cast("bigint").alias("n_changes")))


def change_summary(classified: DataFrame) -> DataFrame:
    """Per kind: feed rows, distinct changes and how many were orphan, stale or applied."""
    return classified.groupBy("kind").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("status") == "orphan").alias("n_orphan"),
        F.count_if(F.col("status") == "stale").alias("n_stale"),
        F.count_if(F.col("status") == "applied").alias("n_applied"))

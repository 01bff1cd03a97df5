"""Every past state of versioned rows that also have a corrections feed, with the period in which it held.

Versions and corrections of an entity are put in one order of time. Running windows over it then carry each
version's values on, overwritten by the corrections that follow it, so the whole history comes from one
shuffle by entity and no moment in time is ever joined with the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.operators.changes import UPDATE_FIELDS, normalized_kind


def state_history(rows: DataFrame, feed: DataFrame, *, key: str = "event_id", version_at: str = "recorded_at",
                  change_id: str = "change_id", changed_at: str = "changed_at", kind: str = "change_kind",
                  fields: tuple[str, ...] = UPDATE_FIELDS) -> DataFrame:
    """The columns of `rows` but `version_at`, plus ``valid_from`` and ``valid_to``.

    The state at a moment is what :func:`effectlab.operators.changes.apply_changes` makes of the versions and
    corrections up to then. There is one row for each longest unbroken period with equal values, nulls being
    equal to nulls; ``valid_to`` is the first moment after it, null if the state still holds. While an entity
    is deleted, or its latest versions disagree, it has no row. Rows without a version time take no part.
    """
    values = [c for c in rows.columns if c != version_at]
    others = [c for c in values if c not in (key, *fields)]
    # Copies are dropped map-side; versions of one moment that still differ leave the entity without a state.
    versions = rows.filter(F.col(version_at).isNotNull()).distinct().groupBy(key, version_at).agg(
        (F.count(F.lit(1)) > 1).alias("conflicted"), F.min(F.struct(*others, *fields)).alias("row"))
    versions = versions.select(
        F.col(key).alias("key"), F.col(version_at).alias("at"), F.lit(None).cast(feed.schema[change_id].dataType).alias("change"),
        F.lit(True).alias("is_version"), "conflicted", F.struct(*[F.col("row")[c].alias(c) for c in others]).alias("others"),
        *[F.col("row")[c].alias(f"new_{i}") for i, c in enumerate(fields)])
    once = feed.groupBy(change_id).agg(*[F.first(c).alias(c) for c in feed.columns if c != change_id])
    update = normalized_kind(kind) == "update"
    changes = once.filter(normalized_kind(kind).isin("update", "delete")).select(
        F.col(key).alias("key"), F.col(changed_at).alias("at"), F.col(change_id).alias("change"), F.lit(False).alias("is_version"),
        (~update).alias("deleted"), *[F.when(update, F.col(c)).alias(f"new_{i}") for i, c in enumerate(fields)])
    steps = versions.unionByName(changes, allowMissingColumns=True)

    # A version comes before the corrections of its moment: those are not later than it, so they are void.
    order = ("at", F.col("change").asc_nulls_first())
    so_far = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select("*", F.count_if("is_version").over(so_far).alias("version"),
                         F.max(F.when(F.col("is_version"), F.col("at"))).over(so_far).alias("version_at"))
    holds = F.col("is_version") | (F.col("at") > F.col("version_at"))
    since = Window.partitionBy("key", "version").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    gone = F.max(F.when(holds, F.coalesce("conflicted", "deleted"))).over(since)
    state = F.struct(F.first("others").over(since).alias("others"), *[
        F.last(F.when(holds, F.col(f"new_{i}")), ignorenulls=True).over(since).alias(f"new_{i}") for i in range(len(fields))])
    steps = steps.select("key", "at", "change", F.when((F.col("version") > 0) & ~gone, state).alias("state"))

    # Of all steps of one moment the last one counts; of equal states in a row the first one does.
    by_time = Window.partitionBy("key").orderBy(*order)
    steps = steps.select("*", F.lead("at").over(by_time).alias("next")).filter(~F.col("at").eqNullSafe(F.col("next")))
    steps = steps.select("*", F.lag("state").over(by_time).alias("before")).filter(~F.col("state").eqNullSafe(F.col("before")))
    steps = steps.select("key", "state", F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"))
    place = {key: F.col("key"), **{c: F.col("state.others")[c] for c in others},
             **{c: F.col(f"state.new_{i}") for i, c in enumerate(fields)}}
    return steps.filter(F.col("state").isNotNull()).select(*[place[c].alias(c) for c in values], "valid_from", "valid_to")

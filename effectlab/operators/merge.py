"""Adding rows of another source to a table that it must not change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unknown_rows(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The different rows whose key is not null and not in `known`, plus ``n_versions``.

    Rows equal in every column count once, nulls being equal to nulls. `n_versions` is the number of
    different rows with the same key: above 1 they disagree, and none of them should be added.
    """
    fresh = rows.filter(F.col(key).isNotNull()).distinct().join(known.select(key).distinct(), key, "left_anti")
    return fresh.withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))

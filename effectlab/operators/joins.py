"""Many-to-one lookups of per-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table (in rows) that is broadcast to every task. A level table row is a
#: key, a double and a count, so this stays in the tens of megabytes. Larger tables are
#: shuffle-joined, and adaptive execution splits partitions of hot keys.
MAX_BROADCAST_ROWS = 500_000


def lookup_join(rows: DataFrame, table: DataFrame, on: str, values: dict[str, str], *,
                level: str = "level", max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                table_rows: int | None = None) -> DataFrame:
    """Left-join `rows` to a table with one row per `level`, matching nulls to nulls.

    `values` maps table columns to the names they get in the output. The table is broadcast
    only when its row count, counted here unless given, is at most `max_broadcast_rows`.
    """
    n = table.count() if table_rows is None else table_rows
    t = table.select(F.col(level).alias("_lvl"), *[F.col(k).alias(v) for k, v in values.items()])
    if n <= max_broadcast_rows:
        t = F.broadcast(t)
    return rows.join(t, rows[on].eqNullSafe(t["_lvl"]), "left").drop("_lvl")

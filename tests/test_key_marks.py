"""Rows are told apart by large sets of keys without a shuffle of the rows."""

import os

from pyspark.sql import functions as F

from effectlab.operators.changes import apply_changes
from effectlab.operators.key_marks import mark_keys
from effectlab.operators.versions import version_summary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_key_of_the_set_is_marked(spark):
    rows = spark.range(100_000).selectExpr("IF(id = 7, NULL, id) AS k")
    keys = rows.filter("k IS NULL OR k % 10 = 0").selectExpr("CAST(k AS INT) AS k")
    n = mark_keys(rows, keys.unionAll(keys), "k", "found").groupBy(
        F.col("k").isNull() | (F.col("k") % 10 == 0), "found").count().collect()
    n = {(r[0], r.found): r["count"] for r in n}
    assert n[True, True] == 10_001 and (True, False) not in n
    assert n.get((False, True), 0) < 900  # others that share a bit


def test_rows_stay_in_place_however_many_events_are_repeated(spark, tmp_path):
    # Made-up events: 600,000 come twice, and 100,000 once.
    rows = spark.range(700_000).selectExpr("id AS event_id", "1 AS recorded_at", "CAST(id AS STRING) AS notes", "1 AS fatalities")
    rows.unionByName(rows.filter("event_id < 600000").withColumn("recorded_at", F.lit(2))).write.parquet(f"{tmp_path}/rows")
    got = version_summary(spark.read.parquet(f"{tmp_path}/rows"))
    assert "SortMergeJoin" not in _plan(got)
    assert {tuple(r) for r in got.groupBy("n_rows", "recorded_at").count().collect()} == {(1, 1, 100_000), (2, 2, 600_000)}


def test_events_without_a_change_are_not_shuffled(spark):
    # Made-up events and corrections.
    current = spark.range(1000).selectExpr("id AS event_id", "TIMESTAMP '2020-01-01' AS recorded_at", "1 AS fatalities",
                                           "'riot' AS event_type", "'text' AS notes")
    feed = spark.createDataFrame([(1, 5, "update", 9), (2, 6, "delete", None), (3, 2000, "update", 4)],
                                 "change_id bigint, event_id bigint, change_kind string, fatalities int").selectExpr(
        "*", "TIMESTAMP '2021-01-01' AS changed_at", "CAST(NULL AS STRING) AS event_type", "CAST(NULL AS STRING) AS notes")
    got = apply_changes(current, feed)
    assert "Union" in _plan(got)
    rows = {r.event_id: (r.fatalities, r.n_changes, r.last_change_at is None) for r in got.collect()}
    assert rows == {i: (9, 1, False) if i == 5 else (1, 0, True) for i in range(1000) if i != 6}

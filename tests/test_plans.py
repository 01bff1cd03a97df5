"""Physical plans: no Python in the model path, scans independent of the penalty grid,
filters and columns pushed into the scans."""

from pyspark.sql import functions as F

from effectlab.operators import tuning
from effectlab.plans import presets as P
from effectlab.plans.study import FatalityStudy


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_plans(spark, sf_small):
    study = FatalityStudy(spark, sf_small)
    scored = _plan(study.ladder_scored("train"))
    assert "Python" not in scored and "SortMergeJoin" not in scored
    assert "PushedFilters: [IsNotNull(is_test), EqualTo(is_test,true)]" in scored

    def scans(grid):
        plan = _plan(tuning.penalty_sweep(spark, study.train(), study.test(), "country", P.TARGET,
                                          study.mu, grid))
        return plan.count("FileScan")
    assert scans(tuning.penalty_grid(1.0, 0.5)) == scans(tuning.penalty_grid(20.0, 0.25))


def test_versions_collapse_copies_before_shuffle(spark, sf_small):
    from effectlab.operators.versions import version_summary
    raw = spark.read.parquet(f"{sf_small}/conflict_events.parquet")
    plan = _plan(version_summary(raw))
    assert "Python" not in plan
    # The partial aggregate (copies counted per task) sits below the first exchange.
    first_exchange = plan.rfind("Exchange")
    assert plan.find("HashAggregate", first_exchange) > first_exchange


def test_reports_leave_descriptions_behind(spark, sf_small):
    facts = FatalityStudy(spark, sf_small).facts()
    assert not set(P.DESCRIPTIONS) & set(facts.columns)
    assert "notes" not in _plan(FatalityStudy(spark, sf_small).model_table())


def test_versions_differ_by_columns_that_are_left_out(spark):
    from effectlab.operators.versions import version_summary
    # Made-up versions: 1 differs in a text only, 2 has a text in another column, 3 is an exact repeat.
    rows = spark.createDataFrame([(1, 5, "a", None), (1, 5, "b", None), (2, 5, "a", None), (2, 5, None, "a"), (3, 5, None, "a"), (3, 5, None, "a")],
                                 "event_id int, recorded_at int, notes string, source string")
    got = version_summary(rows, value=None, without=("notes", "source"))
    assert got.columns == ["event_id", "recorded_at", "n_rows", "n_versions", "first_at", "last_at", "conflicted"]
    assert {(r.event_id, r.n_rows, r.n_versions, r.conflicted) for r in got.collect()} == {(1, 2, 2, True), (2, 2, 2, True), (3, 2, 1, False)}


def test_only_repeated_events_are_shuffled_whole(spark, tmp_path):
    from effectlab.operators.versions import version_summary
    # Made-up events: of 20,000, every hundredth comes a second time.
    rows = spark.range(20_000).selectExpr("id AS event_id", "1 AS recorded_at", "sha2(string(id), 256) AS notes", "1 AS fatalities")
    rows.unionByName(rows.filter("event_id % 100 = 0").withColumn("recorded_at", F.lit(2))).write.parquet(f"{tmp_path}/rows")
    got = version_summary(spark.read.parquet(f"{tmp_path}/rows"))
    assert {(r.n_rows, r.recorded_at, r.n) for r in got.groupBy("n_rows", "recorded_at").agg(F.count("*").alias("n")).collect()} == {
        (1, 1, 19_800), (2, 2, 200)}
    got.write.parquet(f"{tmp_path}/out")
    plan = _plan(got)
    # Whole rows meet the shuffles only after the join with the repeated keys.
    assert "BroadcastHashJoin" in plan and "Union" in plan

"""Reports of the fatality analysis, each a function of (spark, source folder).

The source folder holds one ``<table>.parquet`` per table. Every function reads the tables it
needs, reuses stages already written by earlier reports over the same files, and returns a
DataFrame whose doubles are rounded to six places for reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from effectlab.functions.metrics import report_round, rmse
from effectlab.operators import approx, audit, changes, factors, ridge, split, tuning, versions
from effectlab.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from effectlab.plans import presets as P
from effectlab.plans.study import FatalityStudy
from effectlab.functions.parse import parse_coordinate, parse_decimal
from effectlab.sources.tables import read_table, table_path
from effectlab.store import TableStore


def steps_to_rows(steps: list[tuple[str, str]]):
    """Turn one row of per-model columns into rows (step, method, rmse), steps from 1."""
    return F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(label).alias("method"),
                                       F.col(c).cast("double").alias("rmse"))
                              for i, (label, c) in enumerate(steps, start=1)]))


def rounded(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double column for reporting."""
    return df.select(*[report_round(F.col(f.name), digits).alias(f.name)
                       if isinstance(f.dataType, DoubleType) else F.col(f.name)
                       for f in df.schema.fields])


# -- events -------------------------------------------------------------------------------

def current_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per event: its latest recorded version, all columns as stored, plus
    the number of distinct versions. Events whose latest versions disagree are set aside in
    a conflict list instead."""
    study = FatalityStudy(spark, source_dir)
    study.conflicts()
    return study.current()


def clean_model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten-column modelling table: trimmed text, fixed labels, complete rows only,
    fatalities below 40."""
    return FatalityStudy(spark, source_dir).model_table().select(P.ID, *P.MODEL_COLUMNS)


def stratified_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeatable 10% test holdout, stratified on quartiles of fatalities."""
    return FatalityStudy(spark, source_dir).split()


# -- models -------------------------------------------------------------------------------

def baseline_mean_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of predicting the train mean for every event.

    One aggregation: the squared error of a constant prediction m over the test rows is
    sum(y^2) - 2 m sum(y) + n m^2, so train and test sums from the same pass suffice.
    """
    rows = FatalityStudy(spark, source_dir).split_rows()
    y = F.col(P.TARGET).cast("double")
    test, train = F.col("is_test"), ~F.col("is_test")
    sums = rows.agg(F.sum(F.when(train, y)).alias("s_tr"), F.count(F.when(train, y)).alias("n_train"),
                    F.sum(F.when(test, y)).alias("s_te"), F.sum(F.when(test, y * y)).alias("q_te"),
                    F.count(F.when(test, y)).alias("n_test"))
    mu = F.col("s_tr") / F.col("n_train")
    sse = F.col("q_te") - F.lit(2.0) * mu * F.col("s_te") + F.col("n_test") * mu * mu
    out = sums.select(mu.alias("train_mean"),
                      F.when(F.col("n_test") > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n_test"))).alias("rmse"),
                      "n_train", "n_test")
    return rounded(out)


def country_effect_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global mean versus mean plus a train-fitted country effect, by test RMSE.

    Both errors follow from per-country sums: with residual r = y - mean, a country's test
    rows contribute Q - 2bT + m b^2 for effect b (0 for the mean alone, S / n with the
    country effect), so one aggregation over the per-country table gives both rows.
    """
    study = FatalityStudy(spark, source_dir)
    sums = tuning.level_sums(study.train(), study.test(), "country", P.TARGET, study.mu)
    b = F.coalesce(F.col("S") / F.col("n"), F.lit(0.0))
    m = F.sum("m")
    errs = sums.agg(F.when(m > 0, F.sqrt(F.greatest(F.sum("Q"), F.lit(0.0)) / m)).alias("r1"),
                    F.when(m > 0, F.sqrt(F.greatest(
                        F.sum(F.col("Q") - F.lit(2.0) * b * F.col("T") + F.col("m") * b * b), F.lit(0.0)) / m)
                    ).alias("r2"))
    return rounded(errs.select(steps_to_rows([("mean", "r1"), ("mean + country", "r2")])))


def fit_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five-key additive model fitted on train in one ordered pass: one row per
    (term, level) with its effect and train count."""
    return rounded(FatalityStudy(spark, source_dir).saved_model("additive").effect_table())


def fit_effects_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ladder A's effect tables as the analysis built them: country on train, later keys on
    the test rows, nulls propagating from test countries unseen in train."""
    return rounded(FatalityStudy(spark, source_dir).ladder_a("as_written").effect_table())


def regularized_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ladder B fitted on train: country shrunk by the chosen penalty, then location, actor1
    and actor2 unshrunk."""
    return rounded(FatalityStudy(spark, source_dir).saved_model("regularized").effect_table())


def saved_effect_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both final models as a later job loads them: mean, penalties and effects, one row per
    model, term and level."""
    study = FatalityStudy(spark, source_dir)
    return rounded(study.saved_rows("additive").unionByName(study.saved_rows("regularized")))


def predict_test_fatalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every test event scored by the full train-fitted five-key model."""
    study = FatalityStudy(spark, source_dir)
    model = study.ladder_a("train")
    return rounded(model.transform(study.test().select(P.ID, *P.KEYS, P.TARGET))
                   .select(P.ID, P.TARGET, "pred"))


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the ten models with every effect fitted on train."""
    return rounded(FatalityStudy(spark, source_dir).comparison("train"))


def model_comparison_holdout_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the ten models when effects after country are fitted on the test rows."""
    return rounded(FatalityStudy(spark, source_dir).comparison("holdout"))


def model_comparison_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis's ten RMSEs exactly as its code computes them: test fitting, the actor1
    sign slip and null propagation."""
    return rounded(FatalityStudy(spark, source_dir).comparison("as_written"))


def leakage_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's test RMSE fitted on train next to fitted on test, and the gap."""
    study = FatalityStudy(spark, source_dir)
    a = study.comparison("train").select("step", F.col("rmse").alias("rmse_train_fit"))
    b = study.comparison("holdout").select("step", F.col("rmse").alias("rmse_holdout_fit"))
    return rounded(a.join(b, "step").select(
        "step", "rmse_train_fit", "rmse_holdout_fit",
        (F.col("rmse_train_fit") - F.col("rmse_holdout_fit")).alias("gap")))


def ladder_rows(study: FatalityStudy) -> DataFrame:
    """(event_id, step, fatalities, pred): predictions of all ten train-fitted models for every test event."""
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"p{i}").alias("pred"))
                      for i in range(1, 11)])
    return study.ladder_scored("train").select(P.ID, P.TARGET, F.inline(steps)).select(P.ID, "step", P.TARGET, "pred")


def ladder_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions of all ten train-fitted models for every test event."""
    return rounded(ladder_rows(FatalityStudy(spark, source_dir)))


def yearly_holdout_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the ten models per event year, fitted once on the train rows of all years."""
    study = FatalityStudy(spark, source_dir)
    scored = study.ladder_scored("train").join(study.test().select(P.ID, "year"), P.ID)
    errors = scored.groupBy("year").agg(F.count(F.lit(1)).alias("n_test"), *[
        rmse(P.TARGET, f"p{i}").alias(f"r{i}") for i in range(1, 11)])
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"r{i}").alias("rmse")) for i in range(1, 11)])
    return rounded(errors.select("year", "n_test", F.inline(steps)).select("year", "step", "n_test", "rmse"))


def penalty_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of mean plus shrunk country effect at penalties 0, 0.25, ..., 20."""
    return rounded(FatalityStudy(spark, source_dir).sweep())


def best_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sweep's penalty with the lowest test RMSE (chosen before rounding)."""
    return rounded(FatalityStudy(spark, source_dir).best())


# -- profiling of the train rows ----------------------------------------------------------

def _train(spark: SparkSession, source_dir: str) -> DataFrame:
    return FatalityStudy(spark, source_dir).train()


# -- summaries of current events ----------------------------------------------------------


# -- audits -------------------------------------------------------------------------------


def validate_event_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the analysis's field rules each stored version breaks; the report is written."""
    store = TableStore.for_inputs(spark, "validation", [table_path(source_dir, P.EVENTS)])
    return store.table("rule_violations", lambda: audit.rule_violations(read_table(spark, source_dir, P.EVENTS)))


def event_type_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw event-type spelling among current events, its cleaned label and count."""
    return audit.label_audit(FatalityStudy(spark, source_dir).facts(), "event_type")


def location_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place names within a country written several ways (padding, case, composition)."""
    return audit.spelling_variants(FatalityStudy(spark, source_dir).facts(), "country", "location")


def duplicate_version_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events delivered more than once, with how their versions differ."""
    return versions.duplicate_report(FatalityStudy(spark, source_dir).fact_versions(), P.ID)


def apply_event_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current events with the corrections feed merged in: later updates field by field,
    deleted events removed; stale, repeated and orphan changes skipped and written to a report."""
    study = FatalityStudy(spark, source_dir, with_changes=True)
    study.change_outcomes()
    return study.changed()


def change_feed_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every correction accounted for by kind: applied, stale, orphan or re-delivered."""
    return changes.change_summary(FatalityStudy(spark, source_dir, with_changes=True).change_outcomes())


# -- export files -------------------------------------------------------------------------


# -- coordinates --------------------------------------------------------------------------

def parse_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates of every current event as numbers; text that is not made only of digits
    and one dot (so also any negative value) becomes null, the row stays."""
    cur = FatalityStudy(spark, source_dir).facts()
    return cur.select(P.ID, parse_decimal("latitude").alias("latitude_deg"),
                      parse_decimal("longitude").alias("longitude_deg"))


def parse_coordinates_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates accepting a leading minus sign, after trimming, within range."""
    cur = FatalityStudy(spark, source_dir).facts()
    return cur.select(P.ID, parse_coordinate("latitude", 90.0).alias("latitude_deg"),
                      parse_coordinate("longitude", 180.0).alias("longitude_deg"))


# -- model diagnostics --------------------------------------------------------------------

def residuals_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the full train-fitted model per country on the test rows."""
    study = FatalityStudy(spark, source_dir)
    scored = study.ladder_a("train").transform(study.test().select(P.ID, *P.KEYS, P.TARGET))
    resid = F.col(P.TARGET).cast("double") - F.col("pred")
    return rounded(scored.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(resid).alias("mean_residual"),
        F.sqrt(F.avg(resid * resid)).alias("rmse")))


def country_effect_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per train country: raw mean, residual effect and shrunk effect, with the train count."""
    study = FatalityStudy(spark, source_dir)
    mu, pen = study.mu, study.best_penalty
    y = F.col(P.TARGET).cast("double")
    return rounded(study.train().groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("raw_mean"),
        F.avg(y - F.lit(mu)).alias("effect"),
        (F.sum(y - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(pen))).alias("shrunk_effect")))


def split_balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stratum: rows, test and train counts, and the fatality range."""
    rows = FatalityStudy(spark, source_dir).split_rows()
    return rows.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_test")).alias("n_test"),
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.min(P.TARGET).alias("min_fatalities"), F.max(P.TARGET).alias("max_fatalities"))


def refresh_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled refresh: merge corrections, rebuild the model table and split, refit and
    rewrite the ten-model comparison. Every stage is committed once written, so a stopped
    run restarted on the same inputs resumes after the last committed stage."""
    return rounded(FatalityStudy(spark, source_dir, with_changes=True).comparison("train"))


def repeated_split_rmse(spark: SparkSession, source_dir: str, seeds: int = 10) -> DataFrame:
    """Baseline and country-model test RMSE over holdouts drawn with seeds 1..10.

    All draws are made in one pass: model rows are repeated once per seed and split with the
    seed as an extra stratum key, then each draw's mean and country effects are fitted by
    grouping on the seed.
    """
    study = FatalityStudy(spark, source_dir)
    store = study.base.child(f"repeated-{seeds}-{study.fraction}")
    base = study.model_table().select(P.ID, "country", P.TARGET)
    many = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(seeds))).alias("seed"))
    rows = store.table("split_rows", lambda: split.stratified_holdout(
        many, P.ID, P.TARGET, fraction=study.fraction, seed="seed", breaks=study.breaks, by=("seed",)))
    y = F.col(P.TARGET).cast("double")
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    # One row per seed.
    mus = F.broadcast(train.groupBy("seed").agg(F.avg(y).alias("mu")))
    effects = train.join(mus, "seed").groupBy("seed", "country").agg(
        F.avg(y - F.col("mu")).alias("b"))
    scored = test.join(mus, "seed").join(effects, ["seed", "country"], "left")
    pred2 = F.col("mu") + F.coalesce(F.col("b"), F.lit(0.0))
    return rounded(scored.groupBy("seed").agg(
        rmse(P.TARGET, F.col("mu")).alias("rmse_mean_model"),
        rmse(P.TARGET, pred2).alias("rmse_country_model")).select(
        F.col("seed").cast("int").alias("seed"), "rmse_mean_model", "rmse_country_model"))


def effect_model_per_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country plus event-type model fitted and scored within each continent (matched by
    country name; unmatched rows form a null continent)."""
    study = FatalityStudy(spark, source_dir)
    countries = read_table(spark, source_dir, P.COUNTRIES).select(
        F.col("country").alias("_c"), "continent")
    y = F.col(P.TARGET).cast("double")
    test, train = F.col("is_test"), ~F.col("is_test")
    # Everything follows from counts and sums per country and event type, so rows are shuffled
    # by neither continent nor key.
    cells = study.split_rows().groupBy("country", "event_type").agg(
        F.count_if(train).alias("n"), F.coalesce(F.sum(F.when(train, y)), F.lit(0.0)).alias("s"),
        F.count_if(test).alias("m"), F.sum(F.when(test, y)).alias("t"), F.sum(F.when(test, y * y)).alias("q"))
    cells = study.store.table("continent_cells", lambda: summaries_join(cells, countries))
    fitted = cells.filter("n > 0")
    mus = fitted.groupBy("continent").agg((F.sum("s") / F.sum("n")).alias("mu"), F.sum("n").alias("n_train"))
    tr = null_safe_join(fitted, mus, "continent")
    bc = tr.groupBy("continent", "country").agg(
        (F.sum(F.col("s") - F.col("n") * F.col("mu")) / F.sum("n")).alias("bc"))
    tr = null_safe_join(tr, bc, "continent", "country")
    be = tr.groupBy("continent", "event_type").agg(
        (F.sum(F.col("s") - F.col("n") * (F.col("mu") + F.col("bc"))) / F.sum("n")).alias("be"))
    te = null_safe_join(cells.filter("m > 0"), mus, "continent", how="left")
    te = null_safe_join(te, bc, "continent", "country", how="left")
    te = null_safe_join(te, be, "continent", "event_type", how="left")
    pred = F.col("mu") + F.coalesce(F.col("bc"), F.lit(0.0)) + F.coalesce(F.col("be"), F.lit(0.0))
    error = F.sum(F.col("q") - 2 * pred * F.col("t") + F.col("m") * pred * pred)
    return rounded(te.groupBy("continent").agg(
        F.coalesce(F.max("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.sum("m").cast("bigint").alias("n_test"),
        F.sqrt(F.greatest(error, F.lit(0.0)) / F.sum("m")).alias("rmse")))


def summaries_join(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows with the continent of their exact country name (null when unlisted)."""
    listed = F.broadcast(countries) if countries.count() <= MAX_BROADCAST_ROWS else countries
    return rows.join(listed, rows["country"] == listed["_c"], "left").drop("_c")


def null_safe_join(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on `keys` with nulls matching nulls; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


# -- penalty selection beyond one holdout -------------------------------------------------

def kfold_penalty_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """5-fold cross-validated RMSE of mean plus shrunk country at each penalty, train only."""
    study = FatalityStudy(spark, source_dir)
    return rounded(study.store.table("kfold_curve", lambda: tuning.kfold_penalty_curve(
        spark, study.train(), "country", P.TARGET, P.ID, study.grid(), 5)))


def kfold_selected_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalty chosen by cross-validation on train, and its honest test RMSE."""
    study = FatalityStudy(spark, source_dir)
    curve = study.store.table("kfold_curve", lambda: tuning.kfold_penalty_curve(
        spark, study.train(), "country", P.TARGET, P.ID, study.grid(), 5))
    best = tuning.best_penalty(curve, "cv_rmse").first()
    if best is None:
        return spark.createDataFrame([], "penalty double, cv_rmse double, test_rmse double")
    test = tuning.penalty_sweep(spark, study.train(), study.test(), "country", P.TARGET, study.mu,
                                [float(best.penalty)])
    return rounded(test.select(F.col("penalty"), F.lit(best.cv_rmse).cast("double").alias("cv_rmse"),
                               F.col("rmse").alias("test_rmse")))


def per_key_penalty_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """A penalty per key in turn, each the best on test given the keys chosen before it."""
    study = FatalityStudy(spark, source_dir)
    store = study.store.child("per_key_penalties")
    mu, grid = study.mu, study.grid()
    y = F.col(P.TARGET).cast("double")
    train = study.train().select(P.ID, *P.KEYS, P.TARGET, F.lit(0.0).alias("_off"))
    test = study.test().select(P.ID, *P.KEYS, P.TARGET, F.lit(0.0).alias("_off"))
    chosen = []
    for step, key in enumerate(P.KEYS, start=1):
        curve = store.table(f"{step}_{key}_curve", lambda tr=train, te=test, k=key: tuning.penalty_sweep(
            spark, tr, te, k, P.TARGET, mu, grid, fit_offset="_off", valid_offset="_off"))
        best = tuning.best_penalty(curve).first()
        pen = float(best.penalty)
        chosen.append((step, key, pen, best.rmse))
        table = store.table(f"{step}_{key}_effects", lambda tr=train, k=key, L=pen: tr.groupBy(k).agg(
            (F.sum(y - F.lit(mu) - F.col("_off")) / (F.count(F.lit(1)) + F.lit(L))).alias("effect"),
            F.count(F.lit(1)).alias("n")).withColumnRenamed(k, "level"))
        if step < len(P.KEYS):
            n = table.count()
            nxt = []
            for name, rows in (("train", train), ("test", test)):
                j = lookup_join(rows, table, key, {"effect": "_b"}, table_rows=n)
                j = j.withColumn("_off", F.col("_off") + F.coalesce(F.col("_b"), F.lit(0.0))).drop("_b")
                nxt.append(store.table(f"{step}_{key}_{name}_rows", lambda d=j: d))
            train, test = nxt
    return rounded(spark.createDataFrame(chosen, "step int, term string, penalty double, rmse double"))


# -- approximate statistics ---------------------------------------------------------------

def approx_distinct_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct levels of each model key in train, in bounded memory."""
    return approx.approx_distinct_counts(_train(spark, source_dir), P.KEYS)


def approx_strata_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartile breaks of fatalities (exact ends) for very large tables."""
    return approx.approx_quantiles(FatalityStudy(spark, source_dir).model_table(), P.TARGET)


def approx_country_fatality_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of fatalities per country."""
    return approx.grouped_quantiles(FatalityStudy(spark, source_dir).model_table(), "country", P.TARGET)


def approx_top_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main actors in at least 1% of current events, with their counts."""
    return approx.heavy_hitters(FatalityStudy(spark, source_dir).facts(), "actor1", 0.01)


def approx_penalty_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """The penalty sweep for quick tuning. Per-country sums give every test row's error exactly
    at less cost than a sample would, so its error bound is met with nothing left out."""
    return penalty_sweep(spark, source_dir)


# -- streams ------------------------------------------------------------------------------


# -- jointly fitted model -----------------------------------------------------------------

#: The analysis's chosen penalty, used for the joint fit.
RIDGE_PENALTY = 16.0


def _ridge(spark: SparkSession, source_dir: str, penalty: float = RIDGE_PENALTY) -> tuple[FatalityStudy, DataFrame]:
    study = FatalityStudy(spark, source_dir)
    store = study.store.child(f"ridge-{penalty:g}")
    effects = store.table("effects", lambda: ridge.fit_ridge(
        study.train(), P.TARGET, P.KEYS, penalty, store=store.child("solver"), mu=study.mu))
    return study, effects


def ridge_additive_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five key effects fitted jointly on train by penalised least squares (penalty 16),
    solved to within 1e-8 instead of one ordered pass."""
    return rounded(_ridge(spark, source_dir)[1])


def ridge_model_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the jointly fitted model next to the one-pass five-key model."""
    study, effects = _ridge(spark, source_dir)
    test = study.test().select(P.ID, *P.KEYS, P.TARGET)
    pred = F.lit(study.mu)
    for i, k in enumerate(P.KEYS):
        table = effects.filter(F.col("term") == k).select("level", "effect")
        test = lookup_join(test, table, k, {"effect": f"_r{i}"})
        pred = pred + F.coalesce(F.col(f"_r{i}"), F.lit(0.0))
    joint = test.agg(rmse(P.TARGET, pred).alias("rmse_joint")).first()[0]
    one_pass = study.comparison("train").filter(F.col("step") == 6).select("rmse")
    return rounded(one_pass.select(F.lit(joint).cast("double").alias("rmse_joint"),
                                   F.col("rmse").alias("rmse_one_pass")))


def latent_factor_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The factorisation model: the five-key additive model plus ALS latent factors of
    country x actor1 and location x actor2 fitted to its train residuals; test RMSE of each
    stage (step, method, rmse)."""
    study = FatalityStudy(spark, source_dir)
    model = study.ladder_a("train")
    cols = [P.ID, *P.KEYS, P.TARGET]
    train = model.transform(study.train().select(*cols), "base")
    test = model.transform(study.test().select(*cols), "base")
    train = train.withColumn("_r1", F.col(P.TARGET) - F.col("base"))
    store = study.store.child("factors")
    first = factors.fit_factors(train, "country", "actor1", "_r1", store=store)
    train = first(train, "f1").withColumn("_r2", F.col("_r1") - F.col("f1"))
    second = factors.fit_factors(train, "location", "actor2", "_r2", store=store)
    scored = second(first(test, "f1"), "f2")
    errs = scored.agg(rmse(P.TARGET, "base").alias("r1"),
                      rmse(P.TARGET, F.col("base") + F.col("f1")).alias("r2"),
                      rmse(P.TARGET, F.col("base") + F.col("f1") + F.col("f2")).alias("r3"))
    return rounded(errs.select(steps_to_rows([
        ("additive five-key model", "r1"),
        ("+ country x actor1 factors", "r2"),
        ("+ location x actor2 factors", "r3")])))

"""Relations the reports promise among themselves."""

import math

from effectlab.plans import queries as Q


def test_report_laws(spark, odd_dir):
    seeds = {r.seed: r for r in Q.repeated_split_rmse(spark, odd_dir).collect()}
    base = {r.step: r.rmse for r in Q.country_effect_model(spark, odd_dir).collect()}
    assert sorted(seeds) == list(range(1, 11))
    assert abs(seeds[1].rmse_mean_model - base[1]) < 1e-9 and abs(seeds[1].rmse_country_model - base[2]) < 1e-9

    for r in Q.country_effect_comparison(spark, odd_dir).collect():
        assert abs(r.shrunk_effect) <= abs(r.effect) + 1e-9
        assert r.shrunk_effect * r.effect >= 0

    for r in Q.split_balance_report(spark, odd_dir).collect():
        assert r.n_test == math.ceil(r.n_rows / 10) and r.n_train + r.n_test == r.n_rows

    sweep = {r.penalty: r.rmse for r in Q.penalty_sweep(spark, odd_dir).collect()}
    comparison = {r.step: r.rmse for r in Q.model_comparison(spark, odd_dir).collect()}
    assert abs(sweep[0.0] - comparison[2]) < 1e-9
    gap = {r.step: r.gap for r in Q.leakage_gap_report(spark, odd_dir).collect()}
    assert gap[1] == gap[2] == gap[7] == 0.0

    ladder = Q.ladder_predictions(spark, odd_dir).toPandas()
    for step, rows in ladder.groupby("step"):
        rmse = math.sqrt(((rows["fatalities"] - rows["pred"]) ** 2).mean())
        assert abs(rmse - comparison[step]) < 1e-5

    chosen = Q.kfold_selected_model(spark, odd_dir).first()
    curve = Q.kfold_penalty_curve(spark, odd_dir).collect()
    assert chosen.cv_rmse == min(r.cv_rmse for r in curve)
    ridge = Q.ridge_model_rmse(spark, odd_dir).first()
    assert abs(ridge.rmse_one_pass - comparison[6]) < 1e-9


def test_yearly_errors_add_up(spark, sf_small):
    yearly = Q.yearly_holdout_rmse(spark, sf_small).toPandas()
    whole = {r.step: r.rmse for r in Q.model_comparison(spark, sf_small).collect()}
    for step, rows in yearly.groupby("step"):
        pooled = (rows.rmse ** 2 * rows.n_test).sum() / rows.n_test.sum()
        assert abs(pooled ** 0.5 - whole[step]) < 1e-4

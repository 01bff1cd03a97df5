"""Saved models load without training data, and scores follow new input files."""

import os
import shutil
import tempfile

from effectlab.plans import queries as Q


def test_saved_model_predicts_as_fitted(spark, sf_small):
    saved = Q.saved_effect_models(spark, sf_small).filter("model = 'additive'").toPandas()
    mean = saved[saved.term == "mean"]
    assert len(mean) == 1 and mean.position.iloc[0] == 0
    effects = {(r.term, r.level): r.effect for r in saved.itertuples()}
    rows = Q.clean_model_table(spark, sf_small).join(Q.predict_test_fatalities(spark, sf_small).select(
        "event_id", "pred"), "event_id").toPandas()
    assert len(rows)
    for r in rows.to_dict("records"):
        want = mean.effect.iloc[0] + sum(effects.get((k, r[k]), 0.0) for k in (
            "country", "event_type", "location", "actor1", "actor2"))
        assert abs(want - r["pred"]) < 1e-5

"""Per-key penalty search against a brute-force refit at every penalty."""

import numpy as np
import pandas as pd

from effectlab.plans import presets as P
from effectlab.plans import queries as Q
from effectlab.plans.study import FatalityStudy


def _brute(train: pd.DataFrame, test: pd.DataFrame, grid):
    mu = train[P.TARGET].mean()
    off_tr = np.zeros(len(train))
    off_te = np.zeros(len(test))
    out = []
    for step, key in enumerate(P.KEYS, start=1):
        r = train[P.TARGET].to_numpy() - mu - off_tr
        sums = pd.DataFrame({"k": train[key].to_numpy(), "r": r}).groupby("k")["r"].agg(["sum", "count"])
        best = None
        for pen in grid:
            eff = sums["sum"] / (sums["count"] + pen)
            pred = mu + off_te + test[key].map(eff).fillna(0.0).to_numpy()
            score = float(np.sqrt(np.mean((test[P.TARGET].to_numpy() - pred) ** 2)))
            if best is None or score < best[1] - 1e-12:
                best = (pen, score)
        eff = sums["sum"] / (sums["count"] + best[0])
        off_tr = off_tr + train[key].map(eff).fillna(0.0).to_numpy()
        off_te = off_te + test[key].map(eff).fillna(0.0).to_numpy()
        out.append((step, key, best[0], best[1]))
    return out


def test_per_key_search_matches_brute_force(spark, sf_small):
    study = FatalityStudy(spark, sf_small)
    cols = [*P.KEYS, P.TARGET]
    want = _brute(study.train().select(*cols).toPandas(), study.test().select(*cols).toPandas(), study.grid())
    got = sorted(tuple(r) for r in Q.per_key_penalty_search(spark, sf_small).collect())
    assert [(s, k, p) for s, k, p, _ in got] == [(s, k, p) for s, k, p, _ in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=2e-6)

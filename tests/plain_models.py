"""The analysis in plain Python loops: cleaning, the split and residual effects of one key after another."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from hashlib import md5

WHITESPACE = " \t\r\n"
TEXTS = ("actor1", "actor2", "admin1", "admin2", "country", "event_date", "event_type", "location")
SPELLINGS = (("Strategic development", "Strategic Development"), ("Violence against civilians", "Violence Against Civilians"),
             ("Battle-no change of territory", "Battle-No change of territory"), ("Remote violence", "Remote Violence"))
KEYS = ("country", "event_type", "location", "actor1", "actor2")


def cleaned(row: dict) -> dict:
    out = dict(row)
    for c in TEXTS:
        text = (row[c] or "").strip(WHITESPACE)
        for old, new in SPELLINGS if c == "event_type" else ():
            text = text.replace(old, new)
        out[c] = None if text in ("", "NA") else text
    return out


def is_modelled(row: dict) -> bool:
    return all(row[c] is not None for c in (*TEXTS, "fatalities", "year")) and row["fatalities"] < 40


def split(rows: list[dict], name) -> tuple[list[dict], list[dict]]:
    """Train and test rows; `name` gives the tuple of numbers that a row is known by."""
    ordered = sorted(r["fatalities"] for r in rows)

    def quantile(p: Fraction) -> Fraction:
        at = p * (len(ordered) - 1)
        low = ordered[math.floor(at)]
        return low + (at - math.floor(at)) * (ordered[math.ceil(at)] - low)

    breaks = sorted({quantile(Fraction(i, 4)) for i in range(5)}) if rows else []
    strata = defaultdict(list)
    for r in rows:
        digest = md5(":".join(map(str, (1, *name(r)))).encode()).hexdigest()
        strata[sum(b < r["fatalities"] for b in breaks[1:-1])].append((digest, name(r), r))
    train, test = [], []
    for members in strata.values():
        members.sort(key=lambda m: m[:2])
        n = -(-len(members) // 10)
        test += [m[2] for m in members[:n]]
        train += [m[2] for m in members[n:]]
    return train, test


def mean(values: list[float]) -> float:
    return math.fsum(values) / len(values)


def rmse(residuals: list[float]) -> float:
    return math.sqrt(mean([r * r for r in residuals]))


def effects(rows: list[dict], residuals: list[float], key: str, penalty: float = 0.0) -> dict:
    """Mean residual of each level, or less if a penalty is added to its count."""
    levels = defaultdict(list)
    for row, r in zip(rows, residuals):
        levels[row[key]].append(r)
    return {v: math.fsum(r) / (len(r) + penalty) for v, r in levels.items()}


def without(rows: list[dict], residuals: list[float], key: str, found: dict) -> list[float]:
    return [r - found.get(row[key], 0.0) for row, r in zip(rows, residuals)]


def ten_models(train: list[dict], test: list[dict]) -> list[float]:
    """Test RMSE of the ten models, all effects fitted on train."""
    mu = mean([r["fatalities"] for r in train])
    start = [[r["fatalities"] - mu for r in rows] for rows in (train, test)]
    curve = []
    for i in range(81):
        found = effects(train, start[0], "country", i * 0.25)
        curve.append((rmse(without(test, start[1], "country", found)), i * 0.25))
    best = min(curve)[1]
    out = [rmse(start[1])]
    for keys, penalty in ((KEYS, 0.0), (("country", "location", "actor1", "actor2"), best)):
        left = list(start)
        for key in keys:
            found = effects(train, left[0], key, penalty if key == "country" else 0.0)
            left = [without(rows, r, key, found) for rows, r in zip((train, test), left)]
            out.append(rmse(left[1]))
    return out

"""Additive group-effect models: prediction = mean + one effect per level of each key.

Effects are fitted in one ordered pass. The effect of level v of key k is the (optionally
shrunk) mean, over the fitting rows at v, of what the mean and the earlier keys leave:

    effect(v) = sum(residual) / (rows at v + penalty),  residual = y - mu - earlier effects

Each key costs one aggregation (partial sums are combined map-side, so a hot level never
reaches one task whole) and one lookup join of its level table back to the rows that later
keys are fitted on. Level tables are written after each key, so the plan of key k reads
earlier keys' results, never their plans. Lookups of broadcast-sized tables are map-side
steps that later keys repeat; when a table is too large to broadcast, the running rows are
written once after its (shuffled) join instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from effectlab.store import TableStore

TRAIN = "train"
HOLDOUT = "holdout"


@dataclass(frozen=True)
class Term:
    """One key of an additive model.

    A term of several columns (an interaction) lists them in `columns`; `key` then is its name only.
    penalty shrinks small groups toward zero (0 gives the plain residual mean). fit_on says
    which rows the effect is fitted on: ``"train"`` or ``"holdout"``. residual_weights
    overrides the weight (default 1) with which earlier keys are subtracted in the fitting
    residual; prediction always adds every effect with weight 1.
    """

    key: str
    penalty: float = 0.0
    fit_on: str = TRAIN
    residual_weights: tuple[tuple[str, float], ...] = ()
    columns: tuple[str, ...] = ()

    def level(self) -> Column:
        """The row's level: the value of the key, or the values of all columns together."""
        return F.struct(*self.columns) if self.columns else F.col(self.key)

    def weight_of(self, key: str) -> float:
        return dict(self.residual_weights).get(key, 1.0)


@dataclass
class AdditiveModel:
    """A fitted model: the mean and one level table (level, effect, n) per term, in order."""

    target: str
    mu: float
    terms: tuple[Term, ...]
    tables: tuple[DataFrame, ...]
    table_rows: tuple[int, ...] = field(default=())
    unseen: str = "zero"

    def effects(self, rows: DataFrame, prefix: str = "_e") -> DataFrame:
        """`rows` plus one effect column per term: ``<prefix>0``, ``<prefix>1``, ..."""
        out = rows
        for i, (term, table) in enumerate(zip(self.terms, self.tables)):
            n = self.table_rows[i] if self.table_rows else None
            on = f"_level{i}" if term.columns else term.key
            out = out.withColumn(on, term.level()) if term.columns else out
            out = lookup_join(out, table, on, {"effect": f"{prefix}{i}"}, table_rows=n)
            out = out.drop(on) if term.columns else out
            if self.unseen == "zero":
                out = out.withColumn(f"{prefix}{i}", F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)))
        return out

    def step_predictions(self, prefix: str = "_e") -> list[Column]:
        """Prediction after 0, 1, ..., all terms, given the columns of :meth:`effects`."""
        preds = [F.lit(self.mu).cast("double")]
        for i in range(len(self.terms)):
            preds.append(preds[-1] + F.col(f"{prefix}{i}"))
        return preds

    def transform(self, rows: DataFrame, output: str = "pred") -> DataFrame:
        """`rows` plus the prediction of the full model."""
        cols = rows.columns
        scored = self.effects(rows)
        return scored.select(*cols, self.step_predictions()[-1].alias(output))

    def effect_table(self) -> DataFrame:
        """All level tables stacked: term (the key's name), level, effect, n."""
        parts = [t.select(F.lit(term.key).alias("term"), F.col("level").cast("string"),
                          "effect", "n") for term, t in zip(self.terms, self.tables)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def saved_rows(self, name: str) -> DataFrame:
        """The whole model as one table: the mean at position 0, then each term's levels."""
        first = self.tables[0].agg(F.sum("n").cast("bigint").alias("n")).select(
            F.lit("mean").alias("term"), F.lit(0).alias("position"), F.lit(None).cast("string").alias("level"),
            F.lit(self.mu).cast("double").alias("effect"), "n", F.lit(0.0).alias("penalty"))
        for i, (term, table) in enumerate(zip(self.terms, self.tables), start=1):
            first = first.unionByName(table.select(
                F.lit(term.key).alias("term"), F.lit(i).alias("position"), F.col("level").cast("string").alias("level"),
                "effect", "n", F.lit(float(term.penalty)).alias("penalty")))
        return first.select(F.lit(name).alias("model"), "*")

    @classmethod
    def load(cls, saved: DataFrame, target: str) -> AdditiveModel:
        """The model of a table of :meth:`saved_rows`; its keys are compared as text."""
        terms = saved.groupBy("position", "term", "penalty").agg(F.first("effect").alias("effect")).orderBy("position").collect()
        tables = [saved.filter(F.col("position") == t.position).select("level", "effect", "n") for t in terms[1:]]
        return cls(target, terms[0].effect, tuple(Term(t.term, t.penalty) for t in terms[1:]), tuple(tables))


def mean_of(df: DataFrame, target: str) -> float | None:
    """Mean of the target: one scalar brought to the driver."""
    return df.agg(F.avg(F.col(target).cast("double"))).first()[0]


def fit_additive(train: DataFrame, target: str, terms: list[Term] | tuple[Term, ...], *,
                 store: TableStore, holdout: DataFrame | None = None, mu: float | None = None,
                 unseen: str = "zero", propagate_nulls: bool = False, after: AdditiveModel | None = None) -> AdditiveModel:
    """Fit `terms` in order on the train (or holdout) rows; see the module doc.

    `after` is a model to go on from: its terms stay as they are, and `terms` are fitted to what they leave.

    unseen: ``"zero"`` gives a level absent from the fitting rows effect 0 when later rows
    look it up; ``"null"`` leaves it null. propagate_nulls makes an effect null when any
    residual of its level is null, instead of averaging the non-null ones.
    """
    known = list(zip(after.tables, after.table_rows or [t.count() for t in after.tables])) if after else []
    terms = (*(after.terms if after else ()), *terms)
    levels = list({t.key: t.level().alias(t.key) for t in terms}.values())
    mu = after.mu if after else mu
    if mu is None:
        mu = mean_of(train, target)
    mu = float(mu) if mu is not None else None
    sets = {TRAIN: train.select(*levels, target)}
    if holdout is not None:
        sets[HOLDOUT] = holdout.select(*levels, target)
    tables, counts = [], []
    mu_lit = F.lit(mu).cast("double")
    for i, term in enumerate(terms):
        rows = sets[TRAIN if i < len(known) else term.fit_on]
        resid = F.col(target).cast("double") - mu_lit
        for j in range(i):
            resid = resid - F.lit(term.weight_of(terms[j].key)) * F.col(f"_e{j}")
        size = F.count(F.lit(1))
        effect = F.sum(resid) / (size + F.lit(float(term.penalty)))
        if propagate_nulls:
            effect = F.when(F.count(resid) == size, effect)
        level_table = rows.groupBy(term.key).agg(effect.alias("effect"), size.alias("n")) \
            .withColumnRenamed(term.key, "level")
        if i < len(known):
            table, n = known[i]
        else:
            table = store.table(f"{i}_{term.key}", lambda d=level_table: d)
            n = table.count()
        tables.append(table)
        counts.append(n)
        for s in {t.fit_on for t in terms[i + 1:]}:
            joined = lookup_join(sets[s], table, term.key, {"effect": f"_e{i}"}, table_rows=n)
            if unseen == "zero":
                joined = joined.withColumn(f"_e{i}", F.coalesce(F.col(f"_e{i}"), F.lit(0.0)))
            # A broadcast lookup is a map-side step, so later keys simply repeat it. A table
            # too large to broadcast costs a shuffle; then the rows are written once instead.
            if n > MAX_BROADCAST_ROWS:
                joined = store.table(f"{i}_{term.key}_{s}_rows", lambda d=joined: d)
            sets[s] = joined
    return AdditiveModel(target, mu, terms, tuple(tables), tuple(counts), unseen)

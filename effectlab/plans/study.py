"""Stages of the fatality analysis over one source folder, each written once.

    conflict_events -> event versions -> current events -> model table -> split rows
                    -> effect tables -> sweep -> comparisons

Stages that do not depend on the split (versions, current events, model table) live in a
store keyed by the input files; the split and everything fitted on it live in a child store
keyed by the seed and holdout fraction. Scalars (the train mean, quantile breaks, the chosen
penalty) are the only values brought to the driver.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.metrics import rmse
from effectlab.operators import changes, clean, split, tuning, versions
from effectlab.operators.effects import HOLDOUT, TRAIN, AdditiveModel, fit_additive, mean_of
from effectlab.plans import presets as P
from effectlab.sources.tables import read_table, table_path
from effectlab.store import TableStore

#: Ways the ten models can be fitted: every effect on train; effects after country on the test
#: rows (as the analysis did); or exactly as the analysis's code computes them.
MODES = ("train", "holdout", "as_written")


class FatalityStudy:
    """The analysis of one conflict_events table, optionally with its corrections applied, or of any
    other table with its columns.

    Another table is given as `events`, with the columns that tell its rows apart as `ids` and a store
    for its stages as `base_store`.
    """

    def __init__(self, spark: SparkSession, source_dir: str, *, seed: int = P.SEED,
                 fraction: str = P.HOLDOUT_FRACTION, with_changes: bool = False,
                 events: DataFrame | None = None, ids: tuple[str, ...] = (P.ID,),
                 base_store: TableStore | None = None):
        self.spark = spark
        self.ids = ids
        self.spec = replace(P.CLEAN_SPEC, id_column=ids)
        self._events = events
        self.source_dir = source_dir
        self.seed = seed
        self.fraction = fraction
        self.with_changes = with_changes
        inputs = [table_path(source_dir, P.EVENTS)]
        if with_changes:
            inputs.append(table_path(source_dir, P.CHANGES))
        self.base = base_store or TableStore.for_inputs(spark, "events", inputs, with_changes)
        self.store = self.base.child(f"split-{seed}-{fraction}")

    # -- events -------------------------------------------------------------------------
    def raw(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, P.EVENTS)

    def versions(self) -> DataFrame:
        """The written current-events table: every event's latest row with its version
        statistics, events without a single latest version flagged ``conflicted``."""
        return self.base.table("current_events", lambda: versions.version_summary(
            self.raw(), P.ID, P.RECORDED, P.TARGET))

    def current(self) -> DataFrame:
        """One current row per event, without corrections; the flag filter is pushed into
        the scan of the written table."""
        return versions.current_versions(self.versions(), list(P.EVENT_COLUMNS))

    def fact_versions(self) -> DataFrame:
        """Like :meth:`versions`, without the descriptions."""
        return self.base.table("event_facts", lambda: versions.version_summary(
            self.raw(), P.ID, P.RECORDED, P.TARGET, without=P.DESCRIPTIONS))

    def facts(self) -> DataFrame:
        """One current row per event, without corrections and descriptions."""
        return versions.current_versions(self.fact_versions(), list(P.FACT_COLUMNS))

    def conflicts(self) -> DataFrame:
        return self.base.table("conflicts", lambda: versions.conflicted_keys(self.versions(), P.ID))

    def change_outcomes(self) -> DataFrame:
        """What became of every correction, orphan and stale ones included (written)."""
        feed = read_table(self.spark, self.source_dir, P.CHANGES)
        return self.base.table("change_outcomes", lambda: changes.classify_changes(self.facts(), feed))

    def changed(self) -> DataFrame:
        """Current events with the corrections feed merged in (written)."""
        feed = read_table(self.spark, self.source_dir, P.CHANGES)
        return self.base.table("changed_events", lambda: changes.apply_changes(
            self.current(), feed, key=P.ID, version_at=P.RECORDED))

    def events(self) -> DataFrame:
        """The events the model is built on."""
        if self._events is not None:
            return self._events
        return self.changed() if self.with_changes else self.facts()

    # -- model table and split ----------------------------------------------------------
    def complete_rows(self) -> DataFrame:
        """Cleaned, complete rows before the outlier cut."""
        return clean.complete_rows(self.events(), self.spec)

    def model_table(self) -> DataFrame:
        return self.base.table("model_table", lambda: clean.model_table(self.events(), self.spec))

    @cached_property
    def breaks(self) -> list[float]:
        return split.quantile_breaks(self.model_table(), P.TARGET)

    def split_rows(self) -> DataFrame:
        """Model table rows with stratum and is_test (written)."""
        return self.store.table("split_rows", lambda: split.stratified_holdout(
            self.model_table(), self.ids, P.TARGET, fraction=self.fraction, seed=self.seed,
            breaks=self.breaks))

    def split(self) -> DataFrame:
        return self.split_rows().select(*self.ids, "stratum", "is_test")

    def train(self) -> DataFrame:
        return self.split_rows().filter(~F.col("is_test"))

    def test(self) -> DataFrame:
        return self.split_rows().filter(F.col("is_test"))

    @cached_property
    def mu(self) -> float | None:
        return mean_of(self.train(), P.TARGET)

    # -- models -------------------------------------------------------------------------
    def fit(self, name: str, terms, *, unseen: str = "zero", propagate_nulls: bool = False,
            after: AdditiveModel | None = None) -> AdditiveModel:
        needs_holdout = any(t.fit_on == HOLDOUT for t in terms)
        return fit_additive(self.train(), P.TARGET, terms, store=self.store.child(name),
                            holdout=self.test() if needs_holdout else None, mu=self.mu,
                            unseen=unseen, propagate_nulls=propagate_nulls, after=after)

    def ladder_a(self, mode: str = "train") -> AdditiveModel:
        later = TRAIN if mode == "train" else HOLDOUT
        strict = mode == "as_written"
        return self.fit(f"ladder_a_{mode}", P.ladder_a(later), unseen="null" if strict else "zero",
                        propagate_nulls=strict)

    def ladder_b(self, mode: str = "train") -> AdditiveModel:
        later = TRAIN if mode == "train" else HOLDOUT
        strict = mode == "as_written"
        return self.fit(f"ladder_b_{mode}", P.ladder_b(self.best_penalty, later, sign_slip=strict),
                        unseen="null" if strict else "zero", propagate_nulls=strict)

    def saved_rows(self, name: str) -> DataFrame:
        """The saved model ``additive`` (ladder A) or ``regularized`` (ladder B), fitted on train."""
        return self.store.table(f"model_{name}", lambda: {
            "additive": self.ladder_a, "regularized": self.ladder_b}[name]("train").saved_rows(name))

    def saved_model(self, name: str) -> AdditiveModel:
        """A model loaded from its saved table alone."""
        return AdditiveModel.load(self.saved_rows(name), P.TARGET)

    def grid(self) -> list[float]:
        return tuning.penalty_grid(P.GRID_STOP, P.GRID_STEP)

    def sweep(self) -> DataFrame:
        """Test RMSE of mean + shrunk country at every penalty (written)."""
        return self.store.table("penalty_sweep", lambda: tuning.penalty_sweep(
            self.spark, self.train(), self.test(), "country", P.TARGET, self.mu, self.grid()))

    def best(self) -> DataFrame:
        return tuning.best_penalty(self.sweep())

    @cached_property
    def best_penalty(self) -> float:
        row = self.best().first()
        return float(row.penalty) if row is not None else 0.0

    def ladder_scored(self, mode: str = "train") -> DataFrame:
        """Test rows with the predictions of the ten models, ``p1`` .. ``p10``."""
        a, b = self.ladder_a(mode), self.ladder_b(mode)
        test = self.test().select(*self.ids, *P.KEYS, P.TARGET)
        scored = b.effects(a.effects(test, "_a"), "_b")
        preds = a.step_predictions("_a") + b.step_predictions("_b")[1:]
        return scored.select(*self.ids, P.TARGET, *[p.alias(f"p{i + 1}") for i, p in enumerate(preds)])

    def comparison(self, mode: str = "train") -> DataFrame:
        """Ten rows (step, method, rmse): the models' test RMSE (written)."""
        def build() -> DataFrame:
            scored = self.ladder_scored(mode)
            errs = scored.agg(*[rmse(P.TARGET, f"p{i}").alias(f"r{i}") for i in range(1, 11)])
            labels = P.step_labels(self.best_penalty)
            rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(labels[i - 1]).alias("method"),
                                      F.col(f"r{i}").alias("rmse")) for i in range(1, 11)])
            return errs.select(F.inline(rows))
        return self.store.table(f"comparison_{mode}", build)

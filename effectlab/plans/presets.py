"""The conflict-event analysis: its columns, cleaning rules, keys and model ladders."""

from __future__ import annotations

from effectlab.operators.clean import CleanSpec
from effectlab.operators.effects import HOLDOUT, TRAIN, Term

EVENTS = "conflict_events"
CHANGES = "event_changes"
EXPORTS = "export_lines"
COUNTRIES = "countries"
ACTOR_TYPES = "actor_types"

ID = "event_id"
TARGET = "fatalities"
RECORDED = "recorded_at"

#: Columns of an event row, in stored order.
EVENT_COLUMNS = (
    "event_id", "event_id_cnty", "event_date", "year", "time_precision", "event_type",
    "actor1", "inter1", "actor2", "inter2", "interaction", "country", "gwno", "admin1",
    "admin2", "location", "latitude", "longitude", "geo_precision", "source", "notes",
    "fatalities", "recorded_at",
)

#: Columns that only the current-events table itself shows: most of its bytes, and never part of an analysis.
DESCRIPTIONS = ("event_id_cnty", "source", "notes")
FACT_COLUMNS = tuple(c for c in EVENT_COLUMNS if c not in DESCRIPTIONS)

#: Text columns that are trimmed and required by the modelling table.
TEXT_COLUMNS = ("actor1", "actor2", "admin1", "admin2", "country", "event_date", "event_type",
                "location")

#: The ten columns of the modelling table.
MODEL_COLUMNS = ("actor1", "actor2", "admin1", "admin2", "country", "event_date", "event_type",
                 "fatalities", "location", "year")

#: Events with this many fatalities or more are cut as outliers.
OUTLIER_LIMIT = 40

CLEAN_SPEC = CleanSpec(
    id_column=ID, target=TARGET, text_columns=TEXT_COLUMNS, other_columns=("fatalities", "year"),
    label_column="event_type", target_limit=OUTLIER_LIMIT, keep_order=MODEL_COLUMNS)

#: Model keys in fitting order.
KEYS = ("country", "event_type", "location", "actor1", "actor2")

#: Share of each stratum held out for test, and the seed of the digest order.
HOLDOUT_FRACTION = "0.1"
SEED = 1

#: Penalties tried for the shrunk country effect: 0, 0.25, ..., 20.
GRID_STOP, GRID_STEP = 20.0, 0.25


def ladder_a(fit_later_on: str = TRAIN) -> tuple[Term, ...]:
    """Mean + country + event type + location + actor 1 + actor 2 (models 2-6)."""
    return (Term("country"),) + tuple(Term(k, fit_on=fit_later_on) for k in KEYS[1:])


def ladder_b(penalty: float, fit_later_on: str = TRAIN, sign_slip: bool = False) -> tuple[Term, ...]:
    """Mean + shrunk country + location + actor 1 + actor 2 (models 7-10).

    sign_slip reproduces the analysis's doubled minus: the actor 1 residual adds the location
    effect instead of subtracting it.
    """
    actor1 = Term("actor1", fit_on=fit_later_on,
                  residual_weights=(("location", -1.0),) if sign_slip else ())
    return (Term("country", penalty=penalty), Term("location", fit_on=fit_later_on), actor1,
            Term("actor2", fit_on=fit_later_on))


def step_labels(penalty: float) -> list[str]:
    """Readable labels of the ten models, generated from the ladders."""
    a = ["mean"]
    for k in KEYS:
        a.append(a[-1] + " + " + k)
    b = [f"mean + country (shrunk, penalty {penalty:g})"]
    for k in ("location", "actor1", "actor2"):
        b.append(b[-1] + " + " + k)
    return a + b


__all__ = ["HOLDOUT", "TRAIN"]


#: Types of export file columns by header name; every other column is text.
EXPORT_TYPES = {"EVENT_ID": "bigint", "FATALITIES": "int", "YEAR": "int", "TIME_PRECISION": "int",
                "GEO_PRECISION": "int", "GWNO": "int", "INTER1": "int", "INTER2": "int",
                "INTERACTION": "int"}

#: Columns read from export files, in output order, with their types.
EXPORT_COLUMNS = {c.upper(): EXPORT_TYPES.get(c.upper(), "string") for c in EVENT_COLUMNS
                  if c != RECORDED}

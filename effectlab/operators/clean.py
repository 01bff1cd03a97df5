"""Cleaning a raw event table into a modelling table: one select and one filter, no shuffle."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.functions.text import LABEL_FIXES, blank_to_null, normalize_labels


@dataclass(frozen=True)
class CleanSpec:
    """What cleaning does, column by column.

    text_columns are trimmed and have missing tokens made null; label_column also gets the
    label fixes; the kept columns are then required to be non-null; finally rows whose target
    reaches `target_limit` are cut (there is no lower bound).
    """

    id_column: str | tuple[str, ...]
    target: str
    text_columns: tuple[str, ...]
    other_columns: tuple[str, ...]
    label_column: str | None = None
    label_fixes: tuple[tuple[str, str], ...] = LABEL_FIXES
    target_limit: float | None = None
    keep_order: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keep_order or tuple(sorted(self.text_columns + self.other_columns))


def clean_columns(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Trim, null missing tokens and fix labels; keep the id and the spec's columns."""
    exprs = []
    for c in spec.columns:
        if c in spec.text_columns:
            e = blank_to_null(c)
            if c == spec.label_column:
                e = normalize_labels(e, spec.label_fixes)
            exprs.append(e.alias(c))
        else:
            exprs.append(F.col(c))
    ids = (spec.id_column,) if isinstance(spec.id_column, str) else spec.id_column
    return df.select(*ids, *exprs)


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any of `columns`."""
    return df.dropna(how="any", subset=list(columns))


def cut_outliers(df: DataFrame, target: str, limit: float) -> DataFrame:
    """Keep rows whose target is strictly below `limit`."""
    return df.filter(F.col(target) < F.lit(limit))


def complete_rows(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Cleaned columns with incomplete rows dropped, before the outlier cut."""
    return drop_incomplete(clean_columns(df, spec), spec.columns)


def model_table(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """The whole cleaning: columns, complete rows, then the outlier cut."""
    out = complete_rows(df, spec)
    if spec.target_limit is not None:
        out = cut_outliers(out, spec.target, spec.target_limit)
    return out

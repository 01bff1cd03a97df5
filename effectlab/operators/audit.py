"""Data-quality audits of event rows."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.functions.parse import UNSIGNED_DECIMAL
from effectlab.functions.text import blank_to_null, normalize_labels, trim_whitespace

#: Text fields the modelling table requires.
REQUIRED_TEXT = ("actor1", "actor2", "admin1", "admin2", "country", "event_date", "event_type",
                 "location")


def rule_violations(rows: DataFrame, *, key: str = "event_id", version_at: str = "recorded_at",
                    target: str = "fatalities", limit: int = 40) -> DataFrame:
    """(key, version_at, reason, n_rows) for every rule a stored row breaks.

    Exact repeated rows each count. Rules: missing_<text field> (null, empty or NA after
    trimming), missing_fatalities, missing_year, fatalities_outlier (at or above `limit`),
    bad_latitude / bad_longitude (non-null text that is not one unsigned decimal number).
    """
    checks = [F.when(blank_to_null(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_TEXT]
    checks += [
        F.when(F.col(target).isNull(), F.lit(f"missing_{target}")),
        F.when(F.col("year").isNull(), F.lit("missing_year")),
        F.when(F.col(target) >= limit, F.lit(f"{target}_outlier")),
        F.when(F.col("latitude").isNotNull() & ~F.col("latitude").rlike(UNSIGNED_DECIMAL), F.lit("bad_latitude")),
        F.when(F.col("longitude").isNotNull() & ~F.col("longitude").rlike(UNSIGNED_DECIMAL), F.lit("bad_longitude")),
    ]
    broken = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return rows.select(key, version_at, F.explode(broken).alias("reason")) \
        .groupBy(key, version_at, "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def label_audit(rows: DataFrame, column: str) -> DataFrame:
    """(raw_value, clean_value, n): each raw spelling, its cleaned label and row count."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col(column).alias("raw_value"),
                         normalize_labels(blank_to_null(column)).alias("clean_value"), "n")


def _canonical_udf():
    # Defined inside a function so that executors receive its code with the task and need
    # not import this package.
    def canonical(values: pd.Series) -> pd.Series:
        import unicodedata as ud
        return values.map(lambda v: None if v is None else ud.normalize("NFC", v).casefold())
    return F.pandas_udf(canonical, "string")


def spelling_variants(rows: DataFrame, group: str, column: str) -> DataFrame:
    """(group, canonical, variant, n) for canonical forms written two or more ways.

    Canonical: trimmed, NFC, case-folded. Spellings are counted first, so the Unicode step
    (a vectorised Python function over Arrow batches) sees each distinct spelling once per
    group, not each row.
    """
    spellings = rows.filter(F.col(column).isNotNull()).groupBy(group, column).agg(
        F.count(F.lit(1)).alias("n"))
    canon = spellings.select(group, _canonical_udf()(trim_whitespace(column)).alias("canonical"),
                             F.col(column).alias("variant"), "n")
    w = Window.partitionBy(group, "canonical")
    return canon.withColumn("_forms", F.count(F.lit(1)).over(w)).filter(F.col("_forms") >= 2) \
        .select(group, "canonical", "variant", "n")

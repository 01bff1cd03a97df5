"""Reports on where events happen, whatever the place names and borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.parse import parse_coordinate
from effectlab.operators.zones import zones
from effectlab.plans import presets as P
from effectlab.plans.study import FatalityStudy


def conflict_zones(spark: SparkSession, source_dir: str, *, radius_km: float = 25.0, min_events: int = 20) -> DataFrame:
    """The zone of every current event with valid coordinates: where at least `min_events` events lie within `radius_km`.

    Events outside all zones have a null zone.
    """
    study = FatalityStudy(spark, source_dir)
    events = study.facts().select(P.ID, parse_coordinate("latitude", 90).alias("lat"), parse_coordinate("longitude", 180).alias("lon"))
    store = study.base.child(f"zones-{radius_km:g}-{min_events}")
    return store.table("events", lambda: zones(events, P.ID, "lat", "lon", store=store, radius_km=radius_km, min_events=min_events))


def conflict_zone_totals(spark: SparkSession, source_dir: str, *, radius_km: float = 25.0, min_events: int = 20) -> DataFrame:
    """Events, core events and deaths per zone; events outside all zones are added up under a null zone."""
    found = conflict_zones(spark, source_dir, radius_km=radius_km, min_events=min_events)
    return found.join(FatalityStudy(spark, source_dir).facts().select(P.ID, P.TARGET), P.ID).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if("is_core").alias("n_core_events"),
        F.coalesce(F.sum(F.col(P.TARGET).cast("bigint")), F.lit(0)).alias("total_fatalities"))

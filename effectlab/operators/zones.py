"""Zones where events cluster on the globe: density-based clusters of points by great-circle distance.

Places are put into cubes of space so small that all places of one cube lie within the radius of each other.
Three things follow, which keep the work in proportion to the number of places even where they crowd:

* a cube with enough events makes them all core events without any comparison;
* any other cube has few places, so comparing those with the neighbouring cubes is cheap;
* core events of a cube are in one zone, so zones are components of cubes, not of events.

Most crowded cubes are joined to their neighbours by one core place from each. Only cubes that these leave in
different zones are compared further, by one core place from each of their small parts, and only where those just
miss each other are the places of the nearest parts compared. Cubes, unlike squares on a map, need no
special care at the poles and the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.operators.components import component_roots
from effectlab.operators.joins import lookup_join
from effectlab.store import TableStore

EARTH_KM = 6371.0
#: Parts of a cube along each side.
PARTS = 16


def _distance(a: str, b: str) -> Column:
    """Straight distance in km between the points in columns `a` and `b`."""
    return F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in "xyz"))


def _named(rows: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def zones(events: DataFrame, key: str, latitude: str, longitude: str, *, store: TableStore,
          radius_km: float = 25.0, min_events: int = 20) -> DataFrame:
    """(key, zone_id, is_core) of every event that has both coordinates, in degrees.

    An event is core if at least `min_events` events, itself included, lie within `radius_km`. Core events within the
    radius of each other share a zone, named by its smallest core key. Another event joins the zone of the nearest core
    event within the radius (on ties the smaller zone), else its zone is null. Keys must differ.
    """
    if not 0.05 <= radius_km <= 5000 or min_events < 1:
        raise ValueError("radius_km must be from 0.05 to 5000, min_events at least 1")
    reach = 2 * EARTH_KM * math.sin(radius_km / 2 / EARTH_KM)  # the radius through the ground, not over it
    side = reach / math.sqrt(3) * (1 - 1e-9)
    half = int(EARTH_KM / side) + 4  # cubes from the centre to the edge of the numbered space
    steps = (4 * half * half, 2 * half, 1)
    events = events.select(key, *[(F.col(c) + F.lit(0.0)).alias(n) for c, n in ((latitude, "lat"), (longitude, "lon"))]).dropna(subset=["lat", "lon"])

    def places() -> DataFrame:
        lat, lon = F.radians("lat"), F.radians("lon")
        at = F.struct((F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"),
                      (F.sin(lat) * EARTH_KM).alias("z"))
        found = events.groupBy("lat", "lon").agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("n")).select("*", at.alias("at"))
        cube = sum((F.floor(F.col(f"at.{c}") / side) + half) * s for c, s in zip("xyz", steps))
        part = sum(F.floor(F.pmod(F.col(f"at.{c}") / side, F.lit(1.0)) * PARTS) * PARTS ** i for i, c in enumerate("xyz"))
        return found.select("*", cube.alias("cube"), part.alias("part"))
    places = store.table("places", places)
    cubes = store.table("cubes", lambda: places.groupBy("cube").agg(F.sum("n").alias("in_cube")))
    offsets = [sum(d * s for d, s in zip((dx, dy, dz), steps)) for dx in range(-2, 3) for dy in range(-2, 3) for dz in range(-2, 3)]
    around = cubes.select("cube", F.explode(F.array(*[F.col("cube") + o for o in offsets])).alias("near_cube"))
    near = store.table("near_cubes", lambda: around.join(_named(cubes, "near", "cube"), "near_cube"))

    def judged() -> DataFrame:
        few = places.join(cubes.filter(F.col("in_cube") < min_events), "cube").select("id", "at", "cube")
        counts = few.join(near, "cube").join(_named(places, "near", "cube", "at", "n"), "near_cube").filter(
            _distance("at", "near_at") <= reach).groupBy("id").agg(F.sum("near_n").alias("within"))
        return places.join(counts, "id", "left").select(  # places of full cubes were not counted
            *places.columns, F.coalesce(F.col("within") >= min_events, F.lit(True)).alias("is_core"))
    judged = store.table("judged", judged)
    core = judged.filter("is_core")
    nodes = store.table("core_cubes", lambda: core.groupBy("cube").agg(F.min("id").alias("node"), F.min_by("at", "id").alias("at")))
    roots = component_roots(_touching(core, nodes, near, reach, side, store), store=store.child("components"))
    named = store.table("zones", lambda: nodes.join(roots, "node", "left").select("cube", F.coalesce("root", "node").alias("zone_id")))

    def placed() -> DataFrame:
        # Distances are compared to a thousandth of a millimetre, so that rounding breaks no tie.
        to_core = F.struct(F.round(_distance("at", "near_at"), 9).alias("distance"), "zone_id")
        edge = judged.filter(~F.col("is_core")).join(near, "cube").join(_named(core, "near", "cube", "at"), "near_cube").filter(
            _distance("at", "near_at") <= reach).join(named.withColumnRenamed("cube", "near_cube"), "near_cube")
        edge = edge.groupBy("id").agg(F.min(to_core)["zone_id"].alias("zone_id"))
        inside = core.join(named, "cube").select("id", "zone_id")
        return judged.join(inside.unionByName(edge), "id", "left").select(F.struct("lat", "lon").alias("level"), "zone_id", "is_core")
    placed = store.table("placed", placed)
    rows = lookup_join(events.select(key, F.struct("lat", "lon").alias("place")), placed, "place", {"zone_id": "zone_id", "is_core": "is_core"})
    return rows.select(key, "zone_id", "is_core")


def _touching(core: DataFrame, nodes: DataFrame, near: DataFrame, reach: float, side: float, store: TableStore) -> DataFrame:
    """(a, b): links between nodes of cubes that join all cubes with core places within reach of each other."""
    pairs = near.filter("cube < near_cube").join(nodes, "cube").join(_named(nodes, "near", "cube", "node", "at"), "near_cube")
    sure = pairs.filter(_distance("at", "near_at") <= reach).select(F.col("node").alias("a"), F.col("near_node").alias("b"))
    joined = component_roots(sure, store=store.child("sure_components"))
    roots = store.table("sure_roots", lambda: nodes.join(joined, "node", "left").select("cube", "node", F.coalesce("root", "node").alias("root")))
    pairs = store.table("open_pairs", lambda: near.filter("cube < near_cube").join(roots, "cube").join(
        _named(roots, "near", "cube", "node", "root"), "near_cube").filter("root <> near_root").drop("root", "near_root"))
    # One real core place for each small part of a cube.
    parts = store.table("parts", lambda: core.groupBy("cube", "part").agg(F.min_by("at", "id").alias("at")))
    compared = pairs.join(parts, "cube").join(_named(parts, "near", "cube", "part", "at"), "near_cube")
    gap = F.min(_distance("at", "near_at"))
    gaps = store.table("gaps", lambda: compared.groupBy("cube", "near_cube", "node", "near_node").agg(gap.alias("gap")))
    # Two places are at most this much nearer to each other than the ones that stand for their parts.
    slack = 2 * math.sqrt(3) * side / PARTS * (1 + 1e-9)
    missed = gaps.filter((F.col("gap") > reach) & (F.col("gap") <= reach + slack))
    doubtful = missed.join(parts, "cube").join(_named(parts, "near", "cube", "part", "at"), "near_cube").filter(
        _distance("at", "near_at") <= reach + slack).drop("at", "near_at")
    closer = doubtful.join(core.select("cube", "part", "at"), ["cube", "part"]).join(
        _named(core, "near", "cube", "part", "at"), ["near_cube", "near_part"]).filter(_distance("at", "near_at") <= reach)
    found = gaps.filter(F.col("gap") <= reach).unionByName(closer, allowMissingColumns=True).select(
        F.col("node").alias("a"), F.col("near_node").alias("b"))
    return found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))

"""Zones of events on the globe, against comparing every event with every other."""

import tempfile
import uuid

import numpy as np
import pytest

from effectlab.operators.zones import zones
from effectlab.plans import places
from effectlab.plans import queries as Q
from effectlab.store import TableStore


def _plain_zones(points, radius, least):
    """{id: (zone, is_core)} from rows (id, latitude, longitude)."""
    ids, lat, lon = (np.array(c) for c in zip(*sorted(points)))
    lat, lon = np.radians(lat.astype(float)), np.radians(lon.astype(float))
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    distance = 2 * 6371 * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
    core = (distance <= radius).sum(axis=1) >= least
    zone = np.full(len(ids), -1)
    for start in np.flatnonzero(core):
        reached = [start] if zone[start] < 0 else []
        while reached:
            i = reached.pop()
            if zone[i] < 0:
                zone[i] = ids[start]
                reached.extend(np.flatnonzero((distance[i] <= radius) & core & (zone < 0)))
    out = {}
    for i, id_ in enumerate(ids):
        near = [(round(distance[i, j], 7), zone[j]) for j in np.flatnonzero((distance[i] <= radius) & core)]
        out[int(id_)] = (int(zone[i] if core[i] else min(near)[1]) if near else None, bool(core[i]))
    return out


@pytest.mark.parametrize("scale, radius, least", [("sf_mid", 25.0, 20), ("odd_dir", 60.0, 4)])
def test_zones_of_events(spark, request, scale, radius, least):
    folder = request.getfixturevalue(scale)
    points = [tuple(r) for r in Q.parse_coordinates_signed(spark, folder).collect() if None not in tuple(r)]
    want = _plain_zones(points, radius, least)
    got = {r.event_id: (r.zone_id, r.is_core) for r in places.conflict_zones(spark, folder, radius_km=radius, min_events=least).collect()}
    assert got == want and len({z for z, _ in want.values()}) > 2
    totals = places.conflict_zone_totals(spark, folder, radius_km=radius, min_events=least).collect()
    assert {r.zone_id: r.n_events for r in totals} == {z: sum(v[0] == z for v in want.values()) for z, _ in want.values()}


def test_crowds_poles_and_the_last_meridian(spark):
    random = np.random.default_rng(5)

    def crowd(n, lat, lon, spread):
        return [(lat + a, lon + b) for a, b in random.uniform(-spread, spread, (n, 2))]

    points = crowd(400, 10, 20, 0.1) + crowd(300, 10, 20.42, 0.1)  # two crowds that come near each other
    points += crowd(60, 0, 179.95, 0.04) + crowd(60, 0, -179.95, 0.04)
    points += [(89.95, float(x)) for x in range(-180, 181, 15)] + [(-90.0, 0.0), (-90.0, 90.0), (5.0, -0.0), (5.0, 0.0)]
    points += crowd(150, -30, 60, 1.5)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(points)]
    events = spark.createDataFrame(rows + [(len(rows), None, 1.0)], "id bigint, lat double, lon double")
    for radius, least in ((25.0, 20), (12.0, 3), (25.0, 1)):
        store = TableStore(spark, tempfile.mkdtemp(prefix="zones-", dir="/tmp")).child(uuid.uuid4().hex)
        got = {r.id: (r.zone_id, r.is_core) for r in zones(events, "id", "lat", "lon", store=store, radius_km=radius, min_events=least).collect()}
        assert got == _plain_zones(rows, radius, least)


def test_no_events(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="zones-", dir="/tmp"))
    events = spark.createDataFrame([], "id bigint, lat double, lon double")
    assert zones(events, "id", "lat", "lon", store=store).collect() == []


def test_cubes_of_one_zone_are_not_compared_in_full(spark):
    # Made-up events, evenly spread over a wide area: neighbouring cubes are joined by any two of their places.
    rows = [(60 * i + j, i / 30, j / 30) for i in range(60) for j in range(60)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="zones-", dir="/tmp"))
    got = zones(spark.createDataFrame(rows, "id bigint, lat double, lon double"), "id", "lat", "lon", store=store).collect()
    assert {r.zone_id for r in got} == {0} and len(got) == 3600
    assert spark.read.parquet(store.committed("near_cubes")).count() > 500
    assert spark.read.parquet(store.committed("gaps")).count() < 20

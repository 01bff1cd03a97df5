"""Reports on events over time, against plain loops and the reports that they must agree with."""

import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from effectlab.functions.parse import parse_event_day
from effectlab.operators.state_history import state_history
from effectlab.plans import presets as P
from effectlab.plans import queries as Q
from effectlab.plans import timelines as L

VALUES = [c for c in P.EVENT_COLUMNS if c != P.RECORDED]


def _dated(df):
    return df.withColumn("day", parse_event_day("event_date"))


def _month(day):
    return day.year * 12 + day.month


def _age(month, as_of):
    return _month(as_of) - 1 - _month(month)


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_states_are_the_changed_events_of_their_time(spark, request, scale):
    folder = request.getfixturevalue(scale)
    history = L.event_state_history(spark, folder).cache()
    events, feed = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("conflict_events", "event_changes"))
    # The last two moments are a version's and a correction's own, which count already.
    moments = [datetime(2010, 6, 1), datetime(2018, 1, 1), events.agg(F.percentile_approx("recorded_at", 0.7)).first()[0],
               feed.agg(F.percentile_approx("changed_at", 0.5)).first()[0], datetime(2100, 1, 1)]
    for at in moments:
        then = tempfile.mkdtemp(prefix="then-", dir="/tmp")
        events.filter(F.col("recorded_at") <= at).write.parquet(f"{then}/conflict_events.parquet")
        feed.filter(F.col("changed_at") <= at).write.parquet(f"{then}/event_changes.parquet")
        want = Counter(map(tuple, Q.apply_event_changes(spark, then).select(*VALUES).collect()))
        held = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert Counter(map(tuple, held.select(*VALUES).collect())) == want, at


def test_states_of_one_event(spark):
    day = [datetime(2020, 1, d) for d in range(1, 12)]
    rows = [(1, "a", 5, day[0]), (1, "a", 5, day[0]), (1, "a", 5, day[1]),  # the same values again
            (1, "a", None, day[4]), (1, "b", 1, day[6]), (1, "c", 1, day[6]), (1, "d", 1, day[8])]
    feed = [(1, 1, day[2], " UPDATE ", 7), (2, 1, day[3], "delete", None), (3, 1, day[3], "update", 9),
            (4, 1, day[4], "update", 8),  # no later than the version of its moment
            (5, 1, day[5], "update", None), (6, 2, day[5], "update", 3), (7, 1, day[9], "update", 1), (8, 1, day[10], "update", 2)]
    got = state_history(spark.createDataFrame(rows, "event_id bigint, notes string, fatalities int, recorded_at timestamp"),
                        spark.createDataFrame(feed, "change_id bigint, event_id bigint, changed_at timestamp, change_kind string, fatalities int"),
                        fields=("fatalities",)).orderBy("valid_from").collect()
    assert [tuple(r) for r in got] == [
        (1, "a", 5, day[0], day[2]), (1, "a", 7, day[2], day[3]), (1, "a", None, day[4], day[6]),
        (1, "d", 1, day[8], day[10]), (1, "d", 2, day[10], None)]


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_episodes(spark, request, scale):
    folder, pairs = request.getfixturevalue(scale), defaultdict(list)
    for r in _dated(Q.current_events(spark, folder)).collect():
        actors = sorted((a or "").strip(" \t\r\n") for a in (r.actor1, r.actor2))
        if r.day and not {"", "NA"} & set(actors):
            pairs[r.country, *actors].append((r.day, r.fatalities or 0))
    want = set()
    for pair, events in pairs.items():
        runs = []
        for day, deaths in sorted(events):
            if not runs or day - runs[-1][-1][0] > timedelta(30):
                runs.append([])
            runs[-1].append((day, deaths))
        want |= {(*pair, i, run[0][0], run[-1][0], len(run), sum(d for _, d in run)) for i, run in enumerate(runs, 1)}
    got = [tuple(r) for r in L.conflict_episodes(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("as_of", [date(2019, 1, 1), date(2011, 4, 1)])
def test_nowcast(spark, request, scale, as_of):
    folder, first = request.getfixturevalue(scale), {}
    for r in _dated(spark.read.parquet(f"{folder}/conflict_events.parquet")).collect():
        version = (r.recorded_at, r.country, r.event_date is None, r.event_date or "", r.day)
        first[r.event_id] = min(first.get(r.event_id, version), version, key=lambda v: v[:4])
    events = [(v[1], v[4].replace(day=1), max(_month(v[0]) - _month(v[4]), 0), _month(v[0]) < _month(as_of))
              for v in first.values() if v[4] and v[4] < as_of]
    ends = [(_age(month, as_of), delay) for _, month, delay, reported in events if reported]
    growth = {}
    for k in range(1, max(a for a, _ in ends) + 1):
        early = sum(a >= k and d <= k - 1 for a, d in ends)
        growth[k] = sum(a >= k and d <= k for a, d in ends) / early if early else 1
    want = {}
    for country, month in {e[:2] for e in events}:
        here = [e[3] for e in events if e[:2] == (country, month)]
        expected = sum(here)
        for k, g in growth.items():
            expected *= g if k > _age(month, as_of) else 1
        want[country, month] = (sum(here), pytest.approx(expected, rel=1e-9), len(here))
    got = {(r[0], r[1]): tuple(r)[2:] for r in L.nowcast_late_reports(spark, folder, as_of=as_of).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_forecasts(spark, request, scale):
    folder, series = request.getfixturevalue(scale), defaultdict(lambda: defaultdict(list))
    for r in _dated(Q.current_events(spark, folder)).filter("day is not null").collect():
        series[r.country][r.day.year * 12 + r.day.month - 1].append(r.fatalities or 0)
    last, want = max(m for months in series.values() for m in months), {}
    for country, months in series.items():
        deaths = [sum(months.get(m, ())) for m in range(min(months), last + 1)]
        for t in range(len(deaths) + 1):
            tried = []
            for a in range(1, 11):
                level, error = deaths[0], 0.0
                for x in deaths[1:t]:
                    level, error = a / 10 * x + (1 - a / 10) * level, error + (x - level) ** 2
                tried.append((error, level))
            best = next(level for error, level in tried if error <= min(tried)[0] * (1 + 1e-9))
            m, known = min(months) + t, t < len(deaths)
            want[country, date(m // 12, m % 12 + 1, 1)] = (
                len(months.get(m, ())) if known else None, deaths[t] if known else None, pytest.approx(best, abs=1e-9) if t else None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in L.forecast_country_fatalities(spark, folder).collect()}
    assert got == want
    errors = defaultdict(list)
    for (country, _), (_, deaths, forecast) in sorted(got.items()):
        errors[country].append((deaths, forecast))
    rmses = {country: (len(rows) - 2, *[pytest.approx((sum(e * e for e in left) / len(left)) ** 0.5, abs=2e-6) for left in (
        [x - f for x, f in rows[1:-1]], [x - before for (before, _), (x, _) in zip(rows, rows[1:-1])])])
        for country, rows in errors.items() if len(rows) > 2}
    assert {r[0]: tuple(r)[1:] for r in L.country_forecast_rmse(spark, folder).collect()} == rmses


def test_no_events(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="none-", dir="/tmp")
    for t in ("conflict_events", "event_changes"):
        spark.read.parquet(f"{sf_small}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    for report in (L.event_state_history, L.conflict_episodes, L.nowcast_late_reports, L.forecast_country_fatalities, L.country_forecast_rmse):
        assert report(spark, folder).collect() == [], report.__name__

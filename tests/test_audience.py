"""Panel and campaign measures against plain computations over all pairs."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oohreach.config import EARTH_RADIUS_M
from oohreach.operators import campaigns, exposure, panel, people
from oohreach.plans import jobs
from oohreach.sources.tables import read_billboards, read_panel

ZERO = "00000000-0000-0000-0000-000000000000"


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def metres(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def seconds(time):
    return (time - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1) / 1e6


@pytest.fixture(scope="module")
def tracks(spark, data_dir):
    """Distinct positions of each device, and its fixes in order of time."""
    points = {(r.id.lower(), r.datetime, r.latitude, r.longitude) for r in read_panel(spark, data_dir).collect() if None not in (r.id, r.datetime, r.latitude, r.longitude)}
    points = {p for p in points if p[0] != ZERO}
    at = defaultdict(list)
    for device, time, lat, lon in points:
        at[device, time].append((lat, lon))
    fixes = defaultdict(list)
    for (device, time), places in sorted(at.items()):
        fixes[device].append((time, *np.mean(places, axis=0)))
    return sorted(points), fixes


@pytest.fixture(scope="module")
def sites(spark, data_dir):
    return [tuple(r) for r in read_billboards(spark, data_dir).collect() if r.latitude is not None and r.longitude is not None]


def test_visits(spark, data_dir, tracks, sites):
    lat, lon = np.array([s[2:] for s in sites]).T
    near = defaultdict(set)
    for device, fixes in tracks[1].items():
        for time, y, x in fixes:
            for k in np.flatnonzero(metres(lat, lon, y, x) <= 100):
                near[sites[k][:2], device].add(time)
    want = []
    for (site, device), times in near.items():
        visit = []
        for time in sorted(times):
            if visit and time - visit[-1] > dt.timedelta(minutes=30):
                want.append((*site, device, visit[0], visit[-1], len(visit)))
                visit = []
            visit.append(time)
        want.append((*site, device, visit[0], visit[-1], len(visit)))
    got = sorted(map(tuple, jobs.site_visits(spark, data_dir).collect()), key=repr)
    assert got == sorted(want, key=repr) and len(got) > 50


def test_visits_go_on_over_midnight(spark):
    # Fixes made up for the test: 30 minutes apart belong together, a millisecond more does not.
    start = dt.datetime(2024, 1, 1, 23, 0)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60), start + dt.timedelta(minutes=90, milliseconds=1)]
    fixes = spark.createDataFrame([("d", t, -6.2, 106.8) for t in times], "id string, datetime timestamp, latitude double, longitude double")
    board = spark.createDataFrame([("s", None, -6.2, 106.8), ("s", None, -6.2, 106.8)], "uuid string, name string, latitude double, longitude double")
    got = panel.site_visits(fixes, board).orderBy("visit_start").collect()
    assert [(r.visit_start, r.visit_end, r.fixes) for r in got] == [(times[0], times[2], 3), (times[3], times[3], 1)]


def bearing(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    return np.arctan2(np.sin(lon2 - lon1) * np.cos(lat2), np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(lon2 - lon1))


def test_passes(spark, data_dir, tracks, sites):
    lat, lon = np.array([s[2:] for s in sites]).T
    want = []
    for device, fixes in tracks[1].items():
        for (t0, y0, x0), (t1, y1, x1) in zip(fixes[:-1], fixes[1:], strict=True):
            gap, length = (t1 - t0).total_seconds(), metres(y0, x0, y1, x1)
            if gap > 300 or length / 1000 > 110 * gap / 3600 or not length:
                continue
            first, turn = metres(y0, x0, lat, lon), bearing(y0, x0, lat, lon) - bearing(y0, x0, y1, x1)
            across = np.abs(np.arcsin(np.sin(first / EARTH_RADIUS_M) * np.sin(turn))) * EARTH_RADIUS_M
            along = np.arctan2(np.cos(turn) * np.sin(first / EARTH_RADIUS_M), np.cos(first / EARTH_RADIUS_M)) * EARTH_RADIUS_M
            for k in np.flatnonzero((across <= 100) & (first > 100) & (metres(y1, x1, lat, lon) > 100) & (along >= 0) & (along <= length)):
                want.append((*sites[k][:2], device, t0, t1, across[k]))
    got = sorted(map(tuple, jobs.pass_by_exposure(spark, data_dir).collect()), key=repr)
    want.sort(key=repr)
    assert [x[:5] for x in got] == [x[:5] for x in want] and len(got) > 20
    assert np.allclose([x[5] for x in got], [x[5] for x in want], atol=1e-3)


def linked_devices(points):
    """Pairs whose meetings span a day and a hundredth of a degree, from all pairs of rows close in time."""
    order = sorted(points, key=lambda p: p[1])
    times, met = np.array([seconds(p[1]) for p in order]), defaultdict(list)
    lat, lon = np.array([p[2:] for p in order]).T
    for k, p in enumerate(order):
        high = np.searchsorted(times, times[k] + 10 + 1e-7, "right")
        for j in k + 1 + np.flatnonzero(metres(lat[k], lon[k], lat[k + 1:high], lon[k + 1:high]) <= 100):
            a, b = sorted((p, order[j]), key=lambda x: x[0])
            if a[0] != b[0]:
                met[a[0], b[0]].append(a)
    for pair, rows in met.items():
        span = [max(x) - min(x) for x in zip(*[r[1:] for r in rows], strict=True)]
        if span[0] >= dt.timedelta(days=1) and max(span[1:]) >= 0.01:
            yield pair


def test_people(spark, data_dir, tracks):
    person = {r.id.lower(): r.id.lower() for r in read_panel(spark, data_dir).select("id").distinct().collect() if r.id and r.id != ZERO}
    for a, b in linked_devices(tracks[0]):
        low, high = sorted((person[a], person[b]))
        person = {k: low if v == high else v for k, v in person.items()}
    sizes = defaultdict(int)
    for v in person.values():
        sizes[v] += 1
    got = {r.device_id: (r.person_id, r.person_device_count) for r in jobs.person_devices(spark, data_dir).collect()}
    assert got == {k: (v, sizes[v]) for k, v in person.items()} and len(sizes) < len(person)


def test_visitors_of_busy_places_are_strangers(spark):
    # Devices made up for the test: all are at one busy place on three days; "p" and "q" also travel there together.
    rows = []
    for day in (1, 2, 3):
        for minute in range(5):
            time = dt.datetime(2024, 1, day, 8, minute)
            rows += [("prov", f"d{k:02}", -6.2, 106.8, time) for k in range(30)]
            rows += [("prov", device, -6.2 + 0.004 * (4 - minute), 106.8, time) for device in ("p", "Q")]
    schema = "provider string, id string, latitude double, longitude double, datetime timestamp"
    got = {r.device_id: r.person_id for r in people.person_devices(spark.createDataFrame(rows, schema)).collect()}
    assert got == {f"d{k:02}": f"d{k:02}" for k in range(30)} | {"p": "p", "q": "p"}
    assert people.person_devices(spark.createDataFrame([], schema)).isEmpty()


def test_numbers_keep_the_order_of_ids(spark):
    ids = ["b", "é", "a-1", "a", "zz", "0", "~", "B"]
    found = people.numbered(spark.createDataFrame([(x,) for x in ids * 2], "id string").repartition(5)).orderBy("number").collect()
    assert [row.id for row in found] == sorted(ids, key=str.encode)


@pytest.fixture(scope="module")
def near(spark, data_dir):
    """Proximity rows with the class of their billboard."""
    i = jobs.Inputs(spark, data_dir)
    classes = {(r.billboard_id, r.billboard_name): r.classification for r in i.quads_main.collect()}
    return [(classes[r.billboard_id, r.billboard_name], r.billboard_id, r.billboard_name, r.device_id, r.datetime) for r in i.prox.where("within_100m and datetime is not null").collect()]


def test_reach_of_every_period(spark, data_dir, near):
    days, rows = defaultdict(set), defaultdict(list)
    for cls, _, _, device, time in near:
        days[cls].add(time.date())
        rows[cls, time.date()].append(device)
    got = {tuple(r)[:3]: (r.impressions, r.approx_reach) for r in jobs.flight_reach(spark, data_dir).collect()}
    assert set(got) == {(cls, a, b) for cls, own in days.items() for a in own for b in own if a <= b}
    good = 0
    for (cls, a, b), (impressions, reach) in got.items():
        seen = [x for day in days[cls] if a <= day <= b for x in rows[cls, day]]
        exact = len(set(seen) - {None})
        assert impressions == len(seen) >= reach
        good += abs(reach - exact) <= (2 if exact < 40 else 0.05 * exact)
    assert good >= 0.95 * len(got)


def test_recurrence(spark, data_dir, near):
    dates = defaultdict(set)
    for cls, site, name, device, time in near:
        if device not in (None, ZERO):
            dates[cls, site, name, device, time.hour].add(time.date())
    want = defaultdict(lambda: [0, 0])
    for (cls, _, _, _, hour), seen in dates.items():
        want[cls, hour][0] += 1
        want[cls, hour][1] += len(seen) > 1
    got = {(r.classification, r.hour_of_day): [r.passers, r.recurring_passers] for r in jobs.commuter_recurrence(spark, data_dir).collect()}
    assert got == dict(want)
    assert all(math.isclose(r.recurring_pct, 100 * r.recurring_passers / r.passers) for r in jobs.commuter_recurrence(spark, data_dir).collect())


def test_zones(spark, data_dir):
    i = jobs.Inputs(spark, data_dir)
    median = exposure.reach_thresholds(i.summary_main).first().median_reach
    cells = {(round(r.grid_lat * 1000), round(r.grid_long * 1000)): r for r in i.gaps.where("is_opportunity_gap").collect() if r.unique_devices >= median}
    ids = defaultdict(set)
    for r in i.master.where("latitude is not null and longitude is not null").select("id", F.round(F.round("latitude", 3) * 1000).alias("y"), F.round(F.round("longitude", 3) * 1000).alias("x")).collect():
        ids[int(r.y), int(r.x)].add(r.id)
    want, left = [], set(cells)
    while left:
        zone, todo = [], [left.pop()]
        while todo:
            y, x = todo.pop()
            zone.append((y, x))
            for other in [(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]:
                if other in left:
                    left.remove(other)
                    todo.append(other)
        best = min((cells[c] for c in zone), key=lambda r: (-r.unique_devices, -r.point_count, r.grid_lat, r.grid_long))
        want.append((best.grid_lat, best.grid_long, len(zone), sum(cells[c].point_count for c in zone),
                     len(set().union(*(ids[c] for c in zone)) - {None}), min(cells[c].distance_to_nearest_billboard for c in zone)))
    got = jobs.gap_zones(spark, data_dir).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert all(r.gap_category.startswith("Near") == (r.distance_to_nearest_billboard <= 1500) for r in got)


def test_lasting_changes(spark):
    # Four weeks of made-up visits: all billboards lose half of their visitors at weekends, and the whole network
    # grows in the third week. "half" loses half of its share on the 15th, "gone" is never seen again after the 20th,
    # and "office" has no visitors at weekends at all.
    rng, rows = np.random.default_rng(5), []
    for day in range(28):
        time = dt.datetime(2024, 1, 1 + day, 3)
        for site in [f"s{k}" for k in range(30)] + ["half", "gone", "office"]:
            mean = 60 * (0.5 if time.weekday() > 4 else 1) * (1.5 if day // 7 == 2 else 1)
            mean *= {"half": 0.5 if day >= 14 else 1, "gone": day < 20, "office": time.weekday() < 5}.get(site, 1)
            rows += [(site, None, f"{site}-{day}-{k}", time, 10.0, True, True) for k in range(rng.poisson(mean))]
    schema = "billboard_id string, billboard_name string, device_id string, datetime timestamp, distance_meters double, within_50m boolean, within_100m boolean"
    found = campaigns.site_pattern_changes(spark.createDataFrame(rows, schema)).collect()
    assert {(r.billboard_id, r.daypart) for r in found} == {(s, d) for s in ("half", "gone") for d in ("all day", "00-06")}
    for r in found:
        assert abs((r.change_day - dt.date(2024, 1, 15 if r.billboard_id == "half" else 21)).days) <= 2
        assert r.factor == 0 if r.billboard_id == "gone" else 0.35 < r.factor < 0.65
    assert campaigns.site_pattern_changes(spark.createDataFrame([], schema)).isEmpty()

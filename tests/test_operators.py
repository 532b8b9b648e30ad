"""Operators on small rows built here, checked against brute force or hand counts.

Every id, position and provider below is made up for the test.
"""

import math
import os
import random
import tempfile
from dataclasses import replace
from datetime import datetime

import pytest

from oohreach.config import DEFAULT, EARTH_RADIUS_M
from oohreach.functions.geo import haversine_m
from oohreach.functions.ids import full_id, short_id
from oohreach.operators import calibration, cleaning, mobility, sequence
from oohreach.operators.spatial import within_radius
from oohreach.sources.tables import PING_SCHEMA
from oohreach.streaming import pings as sp


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(max(a, 0.0), 1.0)))


def test_haversine_null_and_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0), (None, 2.0, 1.0, 2.0), (0.0, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert got[1] is None
    assert math.isclose(got[2], _hav(0, 0, 0, 1), rel_tol=1e-12)


@pytest.mark.parametrize("settings", [DEFAULT, replace(DEFAULT, max_broadcast_rows=0)], ids=["broadcast", "shuffled"])
def test_within_radius_equals_brute_force(spark, settings):
    rnd = random.Random(7)
    sites = [(f"s{i}", -6.2 + rnd.uniform(-0.01, 0.01), 106.8 + rnd.uniform(-0.01, 0.01)) for i in range(30)]
    # Odd sites: near the antimeridian, at a pole, and one with a missing coordinate.
    sites += [("am", 0.0, 179.9995), ("pole", 89.9999, 10.0), ("nul", None, 106.8)]
    pts = [(f"p{i}", -6.2 + rnd.uniform(-0.012, 0.012), 106.8 + rnd.uniform(-0.012, 0.012)) for i in range(400)]
    pts += [("x1", 0.0, -179.9999), ("x2", 89.9999, -170.0), ("x3", None, None), ("x4", 90.0 - 1e-7, 100.0)]
    s = spark.createDataFrame(sites, "sid string, site_latitude double, site_longitude double")
    p = spark.createDataFrame(pts, "pid string, latitude double, longitude double")
    pairs = [(r.sid, r.pid) for r in within_radius(p, s, 100.0, settings=settings).collect()]
    got = set(pairs)
    want = {(a, b) for a, la, lo in sites for b, pa, po in pts
            if None not in (la, lo, pa, po) and _hav(la, lo, pa, po) <= 100.0}
    assert got == want
    assert len(pairs) == len(want)
    assert ("am", "x1") in got and ("pole", "x2") in got


def test_provider_triangulation_chapman(spark):
    batches = spark.createDataFrame([(1, "alpha"), (2, "beta"), (3, "alpha")], "batch_id long, provider string")
    rows = [("d1", 1), ("D1 ", 2), ("d2", 1), ("d3", 3), ("d3", 2), ("d4", 2), ("d5", 2),
            (None, 1), (None, 2), (calibration.ZEROED_ID, 1), (calibration.ZEROED_ID, 2)]
    raw = spark.createDataFrame(rows, "id string, batch_id long")
    r = calibration.provider_triangulation(raw, batches).collect()
    assert len(r) == 1
    r = r[0]
    # alpha saw d1 d2 d3, beta saw d1 d3 d4 d5; both saw d1 and d3.
    assert (r.provider_a, r.provider_b, r.devices_a, r.devices_b, r.overlap_devices, r.union_devices) == (
        "alpha", "beta", 3, 4, 2, 5)
    assert r.estimated_devices == round((4 * 5) / 3 - 1, 1)


def test_radius_calibration_reach_is_cumulative(spark):
    cities = spark.createDataFrame(
        [("Home", "P", -1.0, 1.0, -1.0, 1.0, 100.0, 100), ("Away", "Q", 10.0, 11.0, 10.0, 11.0, 50.0, 100)],
        "city string, province string, lat_min double, lat_max double, lon_min double, lon_max double, "
        "area_km2 double, radius_m int")
    sites = spark.createDataFrame([("h", "H", 0.0, 0.0), ("a", "A", 10.5, 10.5)],
                                  "uuid string, name string, latitude double, longitude double")
    deg = 1.0 / 111_195.0  # about one metre of latitude
    final = spark.createDataFrame(
        [("d1", 40 * deg, 0.0), ("d2", 90 * deg, 0.0), ("d2", 20 * deg, 0.0), ("d3", 180 * deg, 0.0),
         ("e1", 10.5 + 120 * deg, 10.5), ("e2", 10.5 + 280 * deg, 10.5)],
        "id string, latitude double, longitude double")
    out = {(r.city, r.radius_m): r for r in calibration.radius_calibration(
        final, sites, cities, candidates_m=(50, 100, 200, 300), home_city="Home", home_radius_m=100).collect()}
    assert [out[("Home", r)].mean_reach for r in (50, 100, 200, 300)] == [2.0, 2.0, 3.0, 3.0]
    assert [out[("Away", r)].mean_reach for r in (50, 100, 200, 300)] == [0.0, 0.0, 1.0, 2.0]
    assert out[("Home", 50)].chosen and out[("Away", 300)].chosen
    assert not out[("Away", 200)].chosen


def test_stream_dedup_survives_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    t = datetime(2024, 1, 1, 8, 0, 0)
    first = [("a", 1.0, 2.0, t, "iOS", 1), ("a", 1.0, 2.0, t, "iOS", 1), (None, None, None, None, None, 1)]
    # The second delivery repeats rows of the first (a re-send) and adds one new row.
    second = [("a", 1.0, 2.0, t, "iOS", 2), (None, None, None, None, None, 2), ("b", 1.0, 2.0, t, "iOS", 2)]
    spark.createDataFrame(first, PING_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(landing)
    sp.run_distinct_pings(spark, landing, out, ckpt)
    assert spark.read.parquet(out).count() == 2
    spark.createDataFrame(second, PING_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(landing)
    sp.run_distinct_pings(spark, landing, out, ckpt)
    got = sorted((r.id or "") for r in spark.read.parquet(out).collect())
    assert got == ["", "a", "b"]


def test_stream_windows_close_once(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(run, "landing")
    sites = spark.createDataFrame([("s", "Site", 0.0, 0.0)], "uuid string, name string, latitude double, "
                                  "longitude double")
    batches = spark.createDataFrame(
        [(1, datetime(2024, 1, 1, 10)), (2, datetime(2024, 1, 3, 12)), (3, datetime(2024, 1, 5, 0))],
        "batch_id long, delivered_at timestamp")
    t = datetime(2024, 1, 1, 8, 30)
    rows1 = [("a", 0.0, 0.0, t, "iOS", 1), ("a", 0.0, 0.0, t, "iOS", 1), (None, 0.0, 0.0, t, "iOS", 1),
             ("far", 1.0, 1.0, t, "iOS", 1)]
    # Delivered more than 48 hours after the 08:00 window ends: quarantined, not counted.
    rows2 = [("late", 0.0, 0.0, t, "iOS", 2)]
    rows3 = [("b", 0.0, 0.0, datetime(2024, 1, 4, 23, 10), "iOS", 3)]
    for rows in (rows1, rows2, rows3):
        spark.createDataFrame(rows, PING_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(landing)
        sp.run_site_hourly_exposure(spark, landing, batches, sites, os.path.join(run, "w"),
                                    os.path.join(run, "q"), os.path.join(run, "ck"))
    emitted = spark.read.schema(sp.WINDOW_SCHEMA).parquet(os.path.join(run, "w")).collect()
    assert [(r.window_start, r.impressions, r.reach) for r in emitted] == [(datetime(2024, 1, 1, 8), 3, 1)]
    still_open = sp.close_open_windows(spark, landing, spark.createDataFrame(emitted, sp.WINDOW_SCHEMA),
                                       batches, sites).collect()
    assert [(r.window_start, r.impressions, r.reach) for r in still_open] == [(datetime(2024, 1, 4, 23), 1, 1)]
    late = spark.read.parquet(os.path.join(run, "q")).collect()
    assert [r.id for r in late] == ["late"]


def test_rows_are_shuffled_once_to_be_reconciled(spark):
    pings = spark.createDataFrame([("x", datetime(2024, 1, 1), -6.2, 106.8, "iOS")], "id string, datetime timestamp, latitude double, longitude double, device_os string")
    plan = cleaning.reconcile(pings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_ids_are_short_where_pings_are_shuffled(spark):
    """Sixteen bytes for a UUID, and every other text comes back as it was."""
    uuid = "0123abcd-4567-89ef-0123-456789abcdef"
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", "a", "x" * 15, "x" * 16, "é-\x00", None]
    ids = spark.createDataFrame([(x,) for x in texts], "id string").select("id", short_id("id").alias("short"))
    rows = ids.select("id", "short", full_id("short").alias("again")).collect()
    assert [r.again for r in rows] == texts
    assert len({r.short and bytes(r.short) for r in rows}) == len(texts)
    assert [r.id for r in rows if r.short and len(r.short) == 16] == [uuid]
    pings = spark.createDataFrame([(x, datetime(2024, 1, 1), -6.2, 106.8, "iOS") for x in texts], "id string, datetime timestamp, latitude double, longitude double, device_os string")
    master = cleaning.reconcile(pings)
    assert sorted(map(repr, (r.id for r in master.collect()))) == sorted(map(repr, texts))
    for df in (master, sequence.drop_speed_anomalies(pings), mobility.grid_density(pings)):
        assert "unhex" in df._jdf.queryExecution().optimizedPlan().toString()

"""Site selection, expansion and nearest sites on small rows made up for the test."""

import math
import random
from datetime import datetime

import pytest

from oohreach.functions.geo import haversine_m
from oohreach.operators import calibration
from oohreach.operators.spatial import nearest_distance

DAY = datetime(2024, 1, 1, 8)
PROX = "billboard_id string, billboard_name string, device_id string, datetime timestamp, within_100m boolean"


def test_reach_over_all_providers(spark):
    later = datetime(2024, 1, 1, 9)
    prox = spark.createDataFrame([("s", "S", "x", DAY, True), ("s", "S", "y", DAY, True), ("s", "S", "z", None, True), ("s", "S", "w", DAY, True), (None, None, None, DAY, True)], PROX)
    # Delivery 4 repeats delivery 1, and delivery 9 is in no manifest. x was elsewhere at the later time.
    raw = spark.createDataFrame([("x", DAY, 1), ("x", DAY, 2), ("x", later, 3), ("y", DAY, 1), ("z", None, 2), ("x", DAY, 4), ("y", DAY, 4), ("w", DAY, 9)],
                                "id string, datetime timestamp, batch_id long")
    batches = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r"), (4, "p")], "batch_id long, provider string")
    got = {row.billboard_id: tuple(row)[2:] for row in calibration.multi_provider_site_reach(prox, raw, batches).collect()}
    assert got == {"s": (3, 2, 2, 1, pytest.approx(3 + 2 / 3 * 2 / 4)), None: (0, 0, 0, 0, 0.0)}


@pytest.mark.parametrize("spread", [0.02, 3.0, 90.0])
def test_nearest_site_is_found_at_any_distance(spark, spread):
    rnd = random.Random(11)

    def place():
        return max(-90.0, min(90.0, -6.2 + rnd.uniform(-spread, spread))), 106.8 + 2 * rnd.uniform(-spread, spread)

    sites = spark.createDataFrame([place() for _ in range(60)] * 2 + [(None, 1.0), (0.0, 179.999), (90.0, 0.0)], "site_latitude double, site_longitude double")
    points = spark.createDataFrame([(k, *place()) for k in range(300)] + [(300, 51.5, -0.1), (301, -6.2, -73.2), (302, None, 5.0), (303, 0.0, -179.999), (304, -90.0, 0.0)],
                                   "k long, latitude double, longitude double")
    got = {row.k: row.distance_meters for row in nearest_distance(points, ["k"], sites, "latitude", "longitude").collect()}
    every = points.dropna().crossJoin(sites.dropna()).select("k", haversine_m("site_latitude", "site_longitude", "latitude", "longitude").alias("d")).groupBy("k").min("d")
    assert got == {row.k: row["min(d)"] for row in every.collect()}
    assert nearest_distance(points, ["k"], sites.limit(0), "latitude", "longitude").count() == 0

"""Device sequences on small rows made up for the test, against plain windows and repeated passes."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT
from oohreach.operators import sequence

SCHEMA = "id string, datetime timestamp, latitude double, longitude double, device_os string"
FEW_ROWS = replace(DEFAULT, rows_per_device_slice=40)


@pytest.fixture(scope="module")
def master(spark):
    rng, start, rows = random.Random(3), datetime(2024, 1, 1), {}
    for device, n in [("hot", 900), (None, 150), ("a", 30), ("b", 1), ("c", 60)]:
        for _ in range(n):
            at = start + timedelta(seconds=rng.randrange(600_000 if device != "hot" else 90_000), milliseconds=rng.randrange(1000))
            spot = (None, 106.8) if rng.random() < 0.02 else (-6.2 + rng.gauss(0, 0.06) * (rng.random() < 0.5), 106.8 + rng.gauss(0, 0.06))
            rows[device, at] = (device, at, *spot, "iOS")
    # One clock set to 1970, and rows without a time.
    rows["hot", 0] = ("hot", datetime(1970, 1, 1, 0, 0, 5), -6.2, 106.8, "iOS")
    rows["hot", 1], rows["a", 1] = ("hot", None, 1.0, 1.0, "iOS"), ("a", None, None, None, None)
    return spark.createDataFrame(list(rows.values()), SCHEMA).repartition(4).cache()


def same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_slices_of_a_heavy_device_are_even(master):
    slices = sequence.with_slices(master.where("datetime is not null"), FEW_ROWS).where("_heavy").groupBy("id", "_slice").count().collect()
    assert {row.id for row in slices} == {"hot", None, "c"}
    assert max(row["count"] for row in slices) <= 2 * FEW_ROWS.rows_per_device_slice


def test_predecessor_equals_plain_lag(master):
    order = Window.partitionBy("id").orderBy("datetime")
    want = master.where("datetime is not null").select("id", "datetime", F.lag("datetime").over(order).alias("p"), F.lag("latitude").over(order).alias("q"))
    for settings in (DEFAULT, FEW_ROWS):
        same(sequence.with_predecessor(master, settings).where("datetime is not null").selectExpr("id", "datetime", "prev_datetime as p", "prev_latitude as q"), want)


def test_iterative_filter_equals_repeated_passes(master):
    want, passes = master, 0
    while True:
        fewer = sequence.drop_speed_anomalies(want).cache()
        passes += 1
        if fewer.count() == want.count():
            break
        want = fewer
    assert passes > 3
    for settings in (DEFAULT, FEW_ROWS):
        same(sequence.iterative_speed_filter(master, settings), want)


def test_repeated_filter_scans_all_devices_of_a_task_together(master):
    plan = sequence.iterative_speed_filter(master)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMap" not in plan

"""Tables brought up to date by delivery date equal those built at once; late pings correct published hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oohreach.functions.geo import haversine_m
from oohreach.functions.timecols import utc_hour_start
from oohreach.operators import cleaning, delivery, exposure, sequence
from oohreach.plans import restatement
from oohreach.sources.tables import read_batches, read_billboards, read_pings


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def inputs(request, spark):
    folder = request.getfixturevalue(request.param)
    return read_pings(spark, folder), read_batches(spark, folder), read_billboards(spark, folder)


def same(a, b):
    """Equal rows, means of coordinates up to rounding."""
    def rounded(df):
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a), rounded(b).select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def built_at_once(pings, billboards):
    master = cleaning.reconcile(pings)
    final = sequence.drop_speed_anomalies(master)
    prox = exposure.proximity(final, billboards).cache()
    return {"master": master, "final": final, "proximity": prox, "summary_100m": exposure.summary(prox, 100)}


def ping(device, day, second, lat, batch, hour=8):
    return device, lat, 106.8, dt.datetime(2024, 1, day, hour, 0, second), "iOS", batch


PINGS = "id string, latitude double, longitude double, datetime timestamp, device_os string, batch_id long"
BATCHES = "batch_id long, provider string, file_name string, delivered_at timestamp, declared_rows long"


def test_restated_hours_equal_a_count_over_all_pings(spark, inputs, tmp_path):
    pings, batches, billboards = inputs
    restatement.publish_hours(spark, pings, batches, billboards, str(tmp_path))
    late = delivery.late_ping_quarantine(pings, batches)
    first = restatement.restate_hours(spark, late.where("batch_id % 2 = 0"), billboards, str(tmp_path))
    assert first.count() <= restatement.restate_hours(spark, late, billboards, str(tmp_path)).count()
    got = restatement.restate_hours(spark, late, billboards, str(tmp_path))

    known = pings.join(batches.select("batch_id").distinct(), "batch_id", "left_semi").where("datetime is not null")
    sites = billboards.select(F.col("uuid").alias("billboard_id"), F.col("name").alias("billboard_name"), F.col("latitude").alias("y"), F.col("longitude").alias("x"))

    def count(rows, prefix):
        near = rows.crossJoin(sites).where(haversine_m("y", "x", "latitude", "longitude") <= 100)
        return near.groupBy("billboard_id", "billboard_name", utc_hour_start("datetime").alias("window_start")).agg(
            F.count("*").alias(f"{prefix}_impressions"), F.count_distinct("id").alias(f"{prefix}_reach")).na.fill("-", ["billboard_id", "billboard_name"])

    keys = ["billboard_id", "billboard_name", "window_start"]
    in_time = known.join(late.select("id", "datetime", "batch_id").distinct(), ["id", "datetime", "batch_id"], "left_anti")
    in_time = in_time.where("id is not null").unionByName(known.where("id is null").join(late.where("id is null").select("datetime", "batch_id").distinct(), ["datetime", "batch_id"], "left_anti").select(*in_time.columns))
    want = count(known, "corrected").join(count(late, "late").drop("late_reach"), keys).join(count(in_time, "published"), keys, "left").na.fill(0)
    assert same(got.na.fill("-", keys[:2]), want.select(*got.columns))

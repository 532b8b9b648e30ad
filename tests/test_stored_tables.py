"""Stored tables, restarts and windows over input made up for the test."""

from datetime import datetime

import pytest

from oohreach.operators import calibration
from oohreach.plans import jobs, refresh
from oohreach.sources.tables import PING_SCHEMA, SITE_SCHEMA
from oohreach.streaming import pings as streaming

DAY = datetime(2024, 1, 1, 8, 30)


def add_pings(spark, data, ids):
    rows = [(x, 0.0, 0.0, DAY, "iOS", 1) for x in ids]
    spark.createDataFrame(rows, PING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/pings")


@pytest.fixture
def data(spark, tmp_path):
    add_pings(spark, tmp_path, ["a", "b"])
    spark.createDataFrame([("s", "Site", 0.0, 0.0)], SITE_SCHEMA).write.parquet(f"{tmp_path}/billboards")
    return str(tmp_path)


def test_a_stopped_run_resumes_only_on_the_same_input(spark, data, monkeypatch):
    build = refresh.build_table

    def stop_after_master(name, *rest):
        if name != "master":
            raise KeyboardInterrupt
        return build(name, *rest)

    out = f"{data}/out"
    monkeypatch.setattr(refresh, "build_table", stop_after_master)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh(spark, data, out)
    assert refresh.latest_published(spark, out) is None
    made = []
    monkeypatch.setattr(refresh, "build_table", lambda name, *rest: made.append(name) or build(name, *rest))
    counts = {row.table_name: row.row_count for row in refresh.refresh(spark, data, out).collect()}
    assert "master" not in made and counts["master"] == 2 and counts["summary_100m"] == 1

    monkeypatch.setattr(refresh, "build_table", stop_after_master)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh(spark, data, out)
    monkeypatch.setattr(refresh, "build_table", build)
    add_pings(spark, data, ["c"])
    counts = {row.table_name: row.row_count for row in refresh.refresh(spark, data, out).collect()}
    assert counts["master"] == 3 and refresh.read_table(spark, out, "master").count() == 3


def test_tables_follow_their_input(spark, data):
    assert jobs.reconcile_pings(spark, data).count() == jobs.reconcile_pings(spark, data).count() == 2
    assert jobs.exposure_summary_100m(spark, data).first().reach == 2
    add_pings(spark, data, ["c", "c"])
    assert jobs.exposure_summary_100m(spark, data).first().reach == 3


def test_profile_shows_the_stored_schema(spark, data, tmp_path):
    spark.createDataFrame([("x", 1, "more")], "id string, latitude int, note string").write.parquet(f"{tmp_path}/other/pings")
    spark.createDataFrame([("s", "Site", 0.0, 0.0)], SITE_SCHEMA).write.parquet(f"{tmp_path}/other/billboards")
    rows = [row for row in jobs.table_profile(spark, f"{tmp_path}/other").collect() if row.table_name == "pings"]
    assert [(row.column_name, row.data_type, row.total_rows) for row in rows] == [("id", "string", 1), ("latitude", "int", 1), ("note", "string", 1)]


def test_every_row_of_a_delivery_counts_however_it_is_read(spark, tmp_path):
    sites = spark.createDataFrame([("s", "Site", 0.0, 0.0)], SITE_SCHEMA)
    batches = spark.createDataFrame([(1, datetime(2024, 1, 1, 10)), (2, datetime(2024, 1, 9))], "batch_id long, delivered_at timestamp")

    def deliver(ids, batch):
        rows = [(x, 0.0, 0.0, DAY if batch == 1 else datetime(2024, 1, 8, 23), "iOS", batch) for x in ids]
        spark.createDataFrame(rows, PING_SCHEMA).coalesce(1).write.mode("append").partitionBy("batch_id").parquet(f"{tmp_path}/landing")
        streaming.run_site_hourly_exposure(spark, f"{tmp_path}/landing", batches, sites, f"{tmp_path}/w", f"{tmp_path}/q", f"{tmp_path}/ck")

    for k in range(3):
        deliver([f"d{k}"], 1)
    deliver(["late"], 2)
    rows = spark.read.schema(streaming.WINDOW_SCHEMA).parquet(f"{tmp_path}/w").collect()
    assert [(row.impressions, row.reach) for row in rows] == [(3, 3)]


def test_every_city_with_sites_gets_a_radius(spark):
    cities = spark.createDataFrame(
        [("Home", "P", -1.0, 1.0, -1.0, 1.0, 100.0, 100), ("Thin", "Q", 10.0, 11.0, 10.0, 11.0, 100.0, 100), ("Empty", "R", 20.0, 21.0, 20.0, 21.0, 100.0, 100)],
        "city string, province string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double, radius_m int")
    sites = spark.createDataFrame([("h", "H", 0.0, 0.0), ("t", "T", 10.5, 10.5), ("e", "E", 20.5, 20.5)], SITE_SCHEMA)
    final = spark.createDataFrame([(f"d{k}", 0.0, 0.0) for k in range(32)] + [("x", 10.9, 10.9), ("y", 10.9, 10.9), (None, 10.9, 10.9)], "id string, latitude double, longitude double")
    chosen = {row.city: row.radius_m for row in calibration.radius_calibration(final, sites, cities, home_city="Home").where("chosen").collect()}
    # A sixteenth of the density asks for four times the radius.
    assert chosen == {"Home": 25, "Thin": 400, "Empty": 600}


def test_stored_tables_are_packed_with_zstandard(spark, data):
    stored = refresh.StoredTables(spark, data).replace("master")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())


def test_large_input_gets_more_tasks(spark, data, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    usual, build, seen = spark.conf.get(name), refresh.build_table, []
    add_pings(spark, data, [f"d{k}" for k in range(38)])
    monkeypatch.setattr(refresh, "PINGS_PER_TASK", 2)
    monkeypatch.setattr(refresh, "build_table", lambda *rest: seen.append(spark.conf.get(name)) or build(*rest))
    assert refresh.StoredTables(spark, data).replace("master").count() == 40
    assert seen == ["20"] and spark.conf.get(name) == usual

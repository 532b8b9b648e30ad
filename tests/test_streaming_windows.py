"""Hourly windows of a stream of deliveries, on a few rows made up for the test."""

import pytest

from hand_tables import SITES, at
from oohreach.sources.tables import BATCH_SCHEMA, PING_SCHEMA, SITE_SCHEMA
from oohreach.streaming import pings as sp

# The window from 8 to 9 o'clock closes at 9 o'clock two days later, just when the second delivery lands.
BATCHES = [(1, "north", "f1", at(12), 2), (2, "north", "f2", at(9, day=3), 4), (3, "north", "f3", at(9, 1, day=3), 2)]
DELIVERED = {
    1: [("u1", -6.2, 106.8, at(8), "iOS", 1), ("u1", -6.2, 106.8, at(8, 30), "iOS", 1)],
    2: [("u1", -6.2, 106.8, at(8, 59), "iOS", 2), ("u2", -6.2, 106.8, at(8), "iOS", 2), (None, -6.2, 106.8, at(8), "iOS", 2), ("u2", -6.2, 106.8, at(9), "iOS", 2)],
    3: [("u3", -6.2, 106.8, at(8), "iOS", 3), ("u3", -6.2, 106.8, at(9), "iOS", 3)],
}


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(BATCHES, BATCH_SCHEMA), spark.createDataFrame(SITES, SITE_SCHEMA)


def test_window_closes_once_with_all_its_deliveries(spark, tables, tmp_path):
    emitted = []
    for batch, rows in DELIVERED.items():
        spark.createDataFrame(rows, PING_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(f"{tmp_path}/landing")
        sp.run_site_hourly_exposure(spark, f"{tmp_path}/landing", *tables, f"{tmp_path}/out", f"{tmp_path}/late", f"{tmp_path}/state")
        out = spark.read.schema(sp.WINDOW_SCHEMA).parquet(f"{tmp_path}/out")
        emitted.append([tuple(r) for r in out.collect()])
    assert emitted == [[], [], [("A", "Alpha", at(8), 5, 2)]]
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/late").collect()] == ["u3"]
    still_open = sp.close_open_windows(spark, f"{tmp_path}/landing", out, *tables)
    assert [tuple(r) for r in still_open.collect()] == [("A", "Alpha", at(9), 2, 2)]


def test_windows_are_added_up_without_python(spark, tables, tmp_path, capsys):
    """A Python call for every open window takes most of the time once there are many."""
    spark.createDataFrame(DELIVERED[1], PING_SCHEMA).write.partitionBy("batch_id").parquet(f"{tmp_path}/landing")
    sp.site_hourly_windows(sp.read_ping_stream(spark, f"{tmp_path}/landing"), *tables).explain()
    plan = capsys.readouterr().out
    assert "SessionWindowStateStoreSave" in plan
    assert "Pandas" not in plan and "Python" not in plan

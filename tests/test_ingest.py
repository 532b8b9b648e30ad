"""Loading deliveries, from tables and from CSV files made up for the test."""

import gzip
from datetime import datetime

import pytest

from oohreach.sources import ingest
from oohreach.sources.csv_files import read_csv_deliveries
from oohreach.sources.tables import BATCH_SCHEMA, PING_SCHEMA

DAY = datetime(2024, 1, 1, 8)


def deliver(spark, folder, batch, ids):
    spark.createDataFrame([(x, 1.0, 2.0, DAY, "iOS", batch) for x in ids], PING_SCHEMA).write.mode("append").parquet(f"{folder}/pings")
    spark.createDataFrame([(batch, "p", "f", DAY, len(ids))], BATCH_SCHEMA).write.mode("append").parquet(f"{folder}/ping_batches")


def test_a_stopped_load_neither_repeats_nor_loses_a_delivery(spark, tmp_path, monkeypatch):
    data, raw = f"{tmp_path}/data", f"{tmp_path}/raw"

    def loaded():
        return sorted(((row.batch_id, row.id or "") for row in ingest.raw_table(spark, raw).collect()))

    deliver(spark, data, 1, ["a", "a", None])
    deliver(spark, data, 2, [])
    assert loaded() == []
    write = ingest.write_by_delivery

    def stop(rows, path):
        write(rows, path)
        (tmp_path / "raw" / "rows" / path.split("/")[-1] / "_SUCCESS").unlink()
        raise KeyboardInterrupt

    monkeypatch.setattr(ingest, "write_by_delivery", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.load_new_deliveries(spark, data, raw)
    monkeypatch.setattr(ingest, "write_by_delivery", write)
    assert loaded() == []
    for _ in range(2):
        ingest.load_new_deliveries(spark, data, raw)
        assert loaded() == [(1, ""), (1, "a"), (1, "a")]
    deliver(spark, data, 3, ["b"])
    ingest.load_new_deliveries(spark, data, raw)
    assert loaded() == [(1, ""), (1, "a"), (1, "a"), (3, "b")]
    assert {(row.batch_id, row.loaded_rows, row.count_matches) for row in ingest.ingest_all(spark, data, f"{tmp_path}/all").collect()} == {(1, 3, True), (2, 0, True), (3, 1, True)}


HEAD = "id,latitude,longitude,datetime,device_os\n"


def test_csv_files_load_whole_or_not_at_all(spark, tmp_path):
    files = {
        1: '"a ""b"", \\\r\nc\n",-6.1234567,106.7,2024-01-01T08:00:00.123456Z," iOS "\n,,,,""\n"é",1.0E-5,2,2024-01-01T10:00:00.000000+02:00,\n',
        2: "",
        3: '"x",1,2,2024-01-01T08:00:00.000000Z,"iOS"\n"y",north,2,2024-01-01T08:00:00.000000Z,"iOS"\n',
        4: '"x",1,2\n',
    }
    for batch, lines in files.items():
        (tmp_path / f"batch_id={batch}").mkdir()
        with gzip.open(tmp_path / f"batch_id={batch}" / "pings.csv.gz", "wb") as out:
            out.write((HEAD + lines).encode())
    rows, rejected = read_csv_deliveries(spark, str(tmp_path))
    got = sorted(map(tuple, rows.collect()), key=repr)
    assert got == sorted([
        ('a "b", \\\r\nc\n', -6.1234567, 106.7, datetime(2024, 1, 1, 8, 0, 0, 123456), " iOS ", 1),
        (None, None, None, None, "", 1),
        ("é", 1e-5, 2.0, DAY, None, 1)], key=repr)
    assert {tuple(row) for row in rejected.collect()} == {(3, 1), (4, 1)}

"""Each core table computed by Spark equals the same table computed by DuckDB from plain SQL."""

import math
import os

import duckdb
import pytest

from oohreach.plans import jobs, reference_sql

TABLES = ["pings", "billboards", "ping_batches", "city_bounds"]


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits=4):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        # Coarse enough that last-bit differences between engines do not reorder rows.
        return (1, round(v, digits))
    if hasattr(v, "isoformat"):
        return (1, v.replace(tzinfo=None).isoformat())
    return (1, v)


def _rows_equal(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif _norm(x) != _norm(y):
            return False
    return True


def _compare(spark_rows, duck_rows):
    # Rows equal at the coarse rounding are then ordered by finer values.
    def key(r):
        return tuple(_norm(v) for v in r), tuple(_norm(v, 8) for v in r)

    s = sorted((tuple(r) for r in spark_rows), key=key)
    d = sorted((tuple(r) for r in duck_rows), key=key)
    assert len(s) == len(d)
    bad = [(x, y) for x, y in zip(s, d) if not _rows_equal(x, y)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(f"{which}_dir")
    df = getattr(jobs, name)(spark, data_dir)
    got = df.collect()
    con = _duck(data_dir)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    want = con.execute(f"SELECT {cols} FROM ({reference_sql.ALL[name]}) q").fetchall()
    if name == "reconcile_pings" or name == "drop_speed_anomalies":
        # device_os is any one of a merged key's values; compare the rest.
        got = [tuple(r)[:4] for r in got]
        want = [tuple(r)[:4] for r in want]
    _compare(got, want)

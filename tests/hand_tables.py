"""Two small sets of tables made up for the tests, small enough to work out every report by hand."""

import datetime as dt

from oohreach.sources.tables import BATCH_SCHEMA, CITY_SCHEMA, PING_SCHEMA, SITE_SCHEMA


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute)


# Monday the 1st; the 6th is a Saturday.
MESSY_SITES = [
    ("s1", "Jl. Bekasi Raya", -6.2, 106.8), ("s2", "Two", -6.3, 106.8), ("s2", "Two", -6.3, 106.8), ("s2", "Two", -6.31, 106.8),
    (None, " ", None, 106.8), ("s4", None, 0.0, 0.0), ("s5", "Medan", 3.5, 98.6), ("s6", "Paris", 48.9, 2.3),
]
MESSY_PINGS = [
    ("a", -6.2, 106.8, at(8), "iOS", 1), ("a", -6.2, 106.8, at(8), "iOS", 2), ("a", -6.2004, 106.8, at(8), "iOS", 1),
    ("b", -6.2, 106.8, at(9), "Android", 1), ("b", -6.205, 106.8, at(9), "Android", 1),
    ("c", -6.2, 106.8, at(10), "iOS", 1), ("c", -6.9, 106.8, at(10), "iOS", 1),
    ("e", -6.21, 106.8, at(10, 30), "iOS", 1), ("e", -6.9, 106.8, at(10, 30), "iOS", 1),
    (None, None, 106.8, at(11), None, 1), ("d", 0.0, 0.0, None, "iOS ", 2),
]

# A and B are 111 m apart, C lies a kilometre south; D is never passed.
SITES = [("A", "Alpha", -6.2, 106.8), ("B", "Beta", -6.201, 106.8), ("C", "Gamma", -6.21, 106.8), ("D", "Delta", -6.35, 106.8)]
PINGS = [
    ("u1", -6.2, 106.8, at(8), "iOS", 1), ("u1", -6.2, 106.8, at(9), "iOS", 1), ("u1", -6.201, 106.8, at(10), "iOS", 1), ("u1", -6.2, 106.8, at(8, day=6), "iOS", 1),
    ("u2", -6.2, 106.8, at(8), "Android", 1), ("u2", -6.21, 106.8, at(12), "Android", 1),
    # 67 m north of A.
    ("u3", -6.1994, 106.8, at(8), "Android", 1),
    # Far from every billboard.
    ("u4", -6.25, 106.9, at(19), "iOS", 1), ("u5", -6.25, 106.9, at(19), "iOS", 1), ("u5", -6.25, 106.9, at(20), "iOS", 1),
    # Ten kilometres in six minutes: 100 km/h, and then in five minutes: 120 km/h.
    ("u6", -6.21, 106.8, at(8), "iOS", 1), ("u6", -6.3, 106.8, at(8, 5), "iOS", 1),
]
# The second file lands three days after the first.
BATCHES = [(1, "north", "f1", at(12), 10), (2, "south", "f2", at(12, day=4), 2), (3, "south", "f3", at(13, day=4), 5)]
CITIES = [("Jakarta", "Jakarta", -6.4, -5.3, 106.4, 107.0, 662.0, 150), ("Elsewhere", "None", 0.0, 1.0, 100.0, 101.0, 10.0, 100)]


def write_tables(spark, folder, sites, pings):
    """Store the tables in ``folder`` as the reports read them."""
    for name, rows, schema in (("pings", pings, PING_SCHEMA), ("billboards", sites, SITE_SCHEMA), ("ping_batches", BATCHES, BATCH_SCHEMA), ("city_bounds", CITIES, CITY_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)

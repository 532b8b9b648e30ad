"""Devices carried by the same person, found from trips that they make together.

Two devices meet where they are close in time and place. Those of one person
meet on several days and along their way; strangers meet at busy places. A busy
place would give a pair for any two of its visitors, so pairs are not looked
for there: of all places near which a device has been, its busiest one is left
out. Devices that meet at two places or more also meet at the less busy one,
which neither of them leaves out. The pairs found are then judged by all their
meetings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oohreach.functions.geo import haversine_m
from oohreach.operators.components import connected_components
from oohreach.operators.panel import SHARED_ID, positions
from oohreach.operators.spatial import point_cells, site_cells
from oohreach.session import materialize

MEET_M, MEET_S = 100.0, 10
# Three cells in a row are shorter than the least distance that linked devices travel together.
CELL_DEG = 0.002
MIN_SPAN_HOURS, MIN_SPAN_DEG = 24, 0.01
_CELL = ["_clat", "_clon"]


def _slot(seconds: int = 0) -> Column:
    """Time slots are twice as long as two devices can be apart, so a time and its surroundings touch two at most."""
    return F.floor((F.unix_micros("datetime") + seconds * 1_000_000) / (2 * MEET_S * 1_000_000))


def places(cells: DataFrame) -> DataFrame:
    """Each cell with its ``place``: the busiest of the cells around it, as (rows, cell)."""
    around = F.array(*[F.struct((F.col("_clat") + y).alias("_clat"), (F.col("_clon") + x).alias("_clon")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    offered = cells.select(F.explode(around).alias("to"), F.struct("n", *_CELL).alias("place"))
    return offered.groupBy("to").agg(F.max("place").alias("place")).select("to.*", "place").join(cells.select(*_CELL), _CELL)


def _renamed(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.select(*[F.col(x).alias(f"{x}_{suffix}") for x in ("id", "datetime", "latitude", "longitude")], *[x for x in rows.columns if x.startswith("_")])


def _meeting() -> Column:
    seconds = F.abs(F.unix_micros("datetime_a") - F.unix_micros("datetime_b")) / 1e6
    return (seconds <= MEET_S) & (haversine_m("latitude_a", "longitude_a", "latitude_b", "longitude_b") <= MEET_M)


def travelling_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of ids, the smaller one first, whose meetings span a day and a distance."""
    own = point_cells(rows, "latitude", "longitude", CELL_DEG)
    place_of = materialize(places(own.groupBy(*_CELL).agg(F.count("*").alias("n"))))
    near = site_cells(rows, "latitude", "longitude", MEET_M, CELL_DEG).join(place_of, _CELL)
    busiest = materialize(near.groupBy("id").agg(F.max("place").alias("busiest")))

    def quiet(placed: DataFrame) -> DataFrame:
        return placed.join(busiest, "id").where("place <> busiest").drop("place", "busiest")

    first = _renamed(quiet(own.join(place_of, _CELL)).withColumn("_slot", _slot()), "a")
    second = _renamed(quiet(near).withColumn("_slot", F.explode(F.array_distinct(F.array(_slot(-MEET_S), _slot(MEET_S))))), "b")
    pairs = first.join(second, [*_CELL, "_slot"]).where((F.col("id_a") < F.col("id_b")) & _meeting()).select("id_a", "id_b").distinct()

    # All meetings of these pairs, at busy places too.
    left = _renamed(rows.withColumn("_slot", _slot()), "a").join(materialize(pairs), "id_a")
    right = _renamed(rows.withColumn("_slot", F.explode(F.array_distinct(F.array(_slot(-MEET_S), _slot(MEET_S))))), "b")

    def span(value: Column) -> Column:
        return F.max(value) - F.min(value)

    met = left.join(right, ["id_b", "_slot"]).where(_meeting()).groupBy("id_a", "id_b").agg(
        span(F.unix_micros("datetime_a")).alias("time"), span(F.col("latitude_a")).alias("lat"), span(F.col("longitude_a")).alias("lon"))
    return met.where((F.col("time") >= MIN_SPAN_HOURS * 3_600_000_000) & (F.greatest("lat", "lon") >= MIN_SPAN_DEG)).select("id_a", "id_b")


def numbered(rows: DataFrame) -> DataFrame:
    """Distinct ids of ``rows``, each with a ``number``; numbers are in the order of the ids."""
    return materialize(rows.select("id").distinct().orderBy("id").withColumn("number", F.monotonically_increasing_id()))


def person_devices(panel: DataFrame) -> DataFrame:
    """Every device with the smallest id of its person and the number of that person's devices.

    Positions are shuffled several times, so they carry short numbers instead of long ids.
    """
    placed = positions(panel)
    ids = numbered(placed)
    rows = materialize(placed.join(ids, "id").withColumn("id", F.col("number")).drop("number"))
    linked = connected_components(travelling_pairs(rows).toDF("a", "b"))
    linked = (linked.join(ids.select(F.col("number").alias("node"), F.col("id").alias("_device")), "node")
              .join(ids.select(F.col("number").alias("root"), F.col("id").alias("_person")), "root"))
    devices = panel.select(F.lower("id").alias("device_id")).where(F.col("device_id") != SHARED_ID).distinct()
    people = devices.join(linked, F.col("device_id") == F.col("_device"), "left").select("device_id", F.coalesce("_person", "device_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("person_device_count")), "person_id").select("device_id", "person_id", "person_device_count")

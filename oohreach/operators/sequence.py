"""Per-device ordered sequences: predecessor lookup, transitions and the speed filter.

A device's predecessor ping is ``lag`` over the device ordered by time. One
advertising id (the zeroed id of handsets with tracking off) can hold a large
share of all rows, so a plain ``Window.partitionBy("id")`` would put that share
on one task. Devices with more than ``rows_per_device_slice`` timed rows are
therefore cut into time slices that hold about equally many rows:

1. Count rows per group of devices, and then per device in the groups that are
   large enough to hold a heavy one. So most ids are never shuffled for this.
   Count the rows of heavy devices per second, and begin a slice whenever the
   running count has grown by ``rows_per_device_slice``.
2. Window by (id, slice). Inside a slice ``lag`` gives the predecessor.
3. The first row of a slice takes the last row of the closest earlier
   slice of the same device, found from a table with one row per
   heavy (id, slice) pair.

Rows with a null datetime sort first in their device and are never part of a
transition, so they are carried through without windowing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, EARTH_RADIUS_M, Settings
from oohreach.functions.geo import haversine_m
from oohreach.functions.ids import full_id, short_id
from oohreach.functions.timecols import whole_seconds_between
from oohreach.session import materialize


# Slices of one device at most; each row is compared with all their starts.
_MAX_SLICES = 1000
# Groups that devices are counted in before they are counted one by one.
_DEVICE_GROUPS = 4096


def with_slices(timed: DataFrame, settings: Settings) -> DataFrame:
    """``timed`` with ``_heavy`` and ``_slice``: 0 for most devices, and a number in time order for heavy ones."""
    # Every slice but a device's last holds ``limit`` rows and more, so the tables that are
    # broadcast here have about one short entry for each two million rows of the input.
    limit, second = settings.rows_per_device_slice, F.unix_seconds("datetime")
    group = F.pmod(F.xxhash64("id"), F.lit(_DEVICE_GROUPS))
    large = timed.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
    heavy = (timed.join(F.broadcast(large), group == F.col("_group"), "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
             .select(F.col("id").alias("_hid"), F.greatest(F.lit(limit), F.ceil(F.col("_n") / _MAX_SLICES)).alias("_rows")))
    same = F.col("id").eqNullSafe(F.col("_hid"))
    so_far = F.sum("_n").over(Window.partitionBy("_hid").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1))
    starts = (timed.join(F.broadcast(heavy), same).groupBy("_hid", "_rows", second.alias("_second")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_cut", F.floor(F.coalesce(so_far, F.lit(0)) / F.col("_rows")))
              .groupBy("_hid", "_cut").agg(F.min("_second").alias("_start"))
              .groupBy("_hid").agg(F.collect_list("_start").alias("_starts")))
    slice_ = F.size(F.filter("_starts", lambda start: start <= second))
    return (timed.join(F.broadcast(starts), same, "left").withColumn("_heavy", F.col("_starts").isNotNull())
            .withColumn("_slice", F.when(F.col("_heavy"), slice_).otherwise(0)).drop("_hid", "_starts"))


def with_predecessor(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Master rows with ``prev_datetime``, ``prev_latitude`` and ``prev_longitude``.

    The predecessor is the previous row of the same id (a null id is one
    device) in datetime order. Rows with a null datetime and each device's
    first row get nulls.
    """
    cols = master.columns
    timed = master.where(F.col("datetime").isNotNull()).withColumn("id", short_id("id"))
    untimed = master.where(F.col("datetime").isNull())

    sliced = with_slices(timed, settings)
    point = F.struct(F.col("datetime").alias("dt"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    w = Window.partitionBy("id", "_slice").orderBy("datetime")
    lagged = sliced.withColumn("_prev", F.lag(point).over(w))

    # Last row of each heavy slice, then the previous non-empty slice's last row.
    last_of_slice = (
        sliced.where(F.col("_heavy"))
        .groupBy("id", "_slice")
        .agg(F.max_by(point, F.col("datetime")).alias("_last"))
    )
    bw = Window.partitionBy("id").orderBy("_slice")
    boundary = (
        last_of_slice.withColumn("_carry", F.lag("_last").over(bw))
        .where(F.col("_carry").isNotNull())
        .select(F.col("id").alias("_bid"), F.col("_slice").alias("_bslice"), "_carry")
    )
    joined = lagged.join(
        F.broadcast(boundary),
        on=F.col("id").eqNullSafe(F.col("_bid")) & (F.col("_slice") == F.col("_bslice")),
        how="left",
    )
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumn("id", full_id("id")).select(
        *cols,
        prev.getField("dt").alias("prev_datetime"),
        prev.getField("lat").alias("prev_latitude"),
        prev.getField("lon").alias("prev_longitude"),
    )
    untimed_out = untimed.select(
        *cols,
        F.lit(None).cast("timestamp").alias("prev_datetime"),
        F.lit(None).cast("double").alias("prev_latitude"),
        F.lit(None).cast("double").alias("prev_longitude"),
    )
    return out.unionByName(untimed_out)


def _speed_columns(df: DataFrame) -> DataFrame:
    dist = haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    secs = whole_seconds_between("prev_datetime", "datetime")
    return (
        df.withColumn("distance_meters", dist)
        .withColumn("time_diff_seconds", secs)
        .withColumn(
            "implied_speed_kmh",
            F.when(F.col("time_diff_seconds") > 0,
                   (F.col("distance_meters") / 1000.0) / (F.col("time_diff_seconds") / 3600.0)),
        )
    )


def transitions(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per master ping with a timed predecessor at least one whole second earlier."""
    df = _speed_columns(with_predecessor(master, settings))
    return df.where(F.col("prev_datetime").isNotNull() & (F.col("time_diff_seconds") > 0)).select(
        "id", "datetime", "prev_datetime", "distance_meters", "time_diff_seconds", "implied_speed_kmh"
    )


def speed_flagged(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Master rows plus ``_too_fast``: reached from the predecessor faster than the limit."""
    df = _speed_columns(with_predecessor(master, settings))
    too_fast = F.coalesce(
        (F.col("time_diff_seconds") > 0) & (F.col("implied_speed_kmh") > settings.max_speed_kmh), F.lit(False)
    )
    return df.select(*master.columns, too_fast.alias("_too_fast"))


def drop_speed_anomalies(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Final pings: master minus each row reached too fast from its unfiltered predecessor (one pass)."""
    return speed_flagged(master, settings).where(~F.col("_too_fast")).drop("_too_fast")


_STACK = "id string, _slice int, _place int, _us long, latitude double, longitude double, _pass double"


def _too_fast(earlier: tuple, later: tuple, max_kmh: float) -> bool:
    """The rule of ``speed_flagged`` for two (microseconds, latitude, longitude) points."""
    seconds = (later[0] - earlier[0]) // 1_000_000
    if seconds <= 0 or any(math.isnan(x) for x in (*earlier[1:3], *later[1:3])):
        return False
    p1, p2 = math.radians(earlier[1]), math.radians(later[1])
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(later[2] - earlier[2]) / 2) ** 2
    metres = 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(max(a, 0.0), 1.0)))
    return metres / 1000 / (seconds / 3600) > max_kmh


def removal_passes(points: list[tuple], stack: list[tuple], max_kmh: float) -> list[float]:
    """For each (microseconds, latitude, longitude) in time order, the pass that removes it; infinite if none does.

    In pass p a point's predecessor is the nearest earlier one that no pass
    before p removed. ``stack`` holds the earlier points that can still be
    one, each removed later than all that follow it, and is kept up to date.
    """
    passes = []
    for point in points:
        removed, gone = math.inf, 0.0
        for earlier in reversed(stack):
            if _too_fast(earlier, point, max_kmh):
                removed = gone + 1
                break
            gone = earlier[3]
        while stack and stack[-1][3] <= removed:
            stack.pop()
        stack.append((*point, removed))
        passes.append(removed)
    return passes


def _judged(batches: Iterator[pa.RecordBatch], max_kmh: float) -> Iterator[tuple[pa.RecordBatch, list[bool], list[tuple]]]:
    """Each batch with its rows that no pass removes, and the (id, slice, stack) that ended in it.

    Slices come one after another, in time order. In front of a slice's rows
    stands the stack that the slice before it left: the rows with a ``_place``.
    """
    key, stack = None, []
    for batch in batches:
        ids, slices, starts = (batch.column(x).to_pylist() for x in ("id", "_slice", "_pass"))
        points = list(zip(*[batch.column(x).to_numpy(zero_copy_only=False).tolist() for x in ("_us", "latitude", "longitude")], strict=True))
        kept, ended, at = [], [], 0
        while at < len(ids):
            if (ids[at], slices[at]) != key:
                if key is not None:
                    ended.append((*key, stack))
                key, stack = (ids[at], slices[at]), []
            if starts[at] is not None:
                stack.append((*points[at], starts[at]))
                kept.append(False)
                at += 1
                continue
            end = at + 1
            while end < len(ids) and ids[end] == key[0] and slices[end] == key[1]:
                end += 1
            kept += map(math.isinf, removal_passes(points[at:end], stack, max_kmh))
            at = end
        yield batch, kept, ended
    if key is not None:
        yield None, [], [(*key, stack)]


def iterative_speed_filter(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The rows left when the one-pass speed filter is repeated until a pass removes nothing.

    One scan of a device in time order finds for every row the pass that
    removes it. A task scans all its devices in one go. The slices of a heavy
    device are scanned side by side, each from the stack that the slice before
    it left, until no stack changes.
    """
    limit, columns, schema = settings.max_speed_kmh, master.columns, master.schema
    none = master.sparkSession.createDataFrame([], _STACK)
    sliced = with_slices(master.where(F.col("datetime").isNotNull()), settings).withColumns({"_slice": F.col("_slice").cast("int"), "_us": F.unix_micros("datetime")})

    def scanned(rows: DataFrame, stacks: DataFrame, scan: Callable, result) -> DataFrame:
        ordered = rows.unionByName(stacks, allowMissingColumns=True).repartition("id", "_slice").sortWithinPartitions("id", "_slice", F.asc_nulls_last("_place"), "_us")
        return ordered.mapInArrow(scan, result)

    def left_stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ended in _judged(batches, limit):
            rows = [(id_, slice_, place, *point) for id_, slice_, stack in ended for place, point in enumerate(stack)]
            if rows:
                types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["id", "_slice", "_place", "_us", "latitude", "longitude", "_pass"])

    def kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, kept, _ in _judged(batches, limit):
            if batch is not None:
                yield batch.select(columns).filter(pa.array(kept, pa.bool_()))

    heavy = materialize(sliced.where("_heavy").select("id", "_slice", "_us", "latitude", "longitude"))
    slices = heavy.select(F.col("id").alias("_id"), F.col("_slice").alias("_of")).distinct()
    stacks, before = none, None
    while not heavy.isEmpty():
        left = scanned(heavy, stacks, left_stacks, _STACK).withColumn("_slice", F.col("_slice") + 1)
        # The last slice of a device has none after it.
        stacks = materialize(left.join(F.broadcast(slices), F.col("id").eqNullSafe(F.col("_id")) & (F.col("_slice") == F.col("_of")), "left_semi"))
        now = stacks.agg(F.sum(F.xxhash64(*stacks.columns).cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    timed = scanned(sliced.drop("_heavy"), stacks, kept_rows, schema)
    return timed.unionByName(master.where(F.col("datetime").isNull()))


def fastest_transitions(trans: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` transitions with the highest implied speed, nulls last."""
    return trans.orderBy(F.col("implied_speed_kmh").desc_nulls_last(), "id", "datetime").limit(k)


def speed_anomalies(trans: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Transitions strictly faster than the limit."""
    return trans.where(F.col("implied_speed_kmh") > settings.max_speed_kmh).select(
        "id", "datetime", "implied_speed_kmh")


def speed_anomaly_summary(trans: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Anomalous, device and total transition counts with the anomalous share in percent."""
    from oohreach.functions.ratios import rounded_ratio

    agg = trans.agg(
        F.count_if(F.col("implied_speed_kmh") > settings.max_speed_kmh).alias("anomalous_transitions"),
        F.count_distinct("id").alias("total_device_with_multirecord"),
        F.count(F.lit(1)).alias("total_transitions"),
    )
    return agg.withColumn(
        "pct_anomalous", rounded_ratio("anomalous_transitions", "total_transitions", decimals=2, scale=100)
    )


def speed_threshold_sensitivity(trans: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flagged transitions at each speed limit, against all transitions, in one pass."""
    aggs = [F.count_if(F.col("implied_speed_kmh") > float(t)).alias(f"_f{i}")
            for i, t in enumerate(settings.speed_thresholds_kmh)]
    one = trans.agg(F.count(F.lit(1)).alias("total_transitions"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(int(t)).cast("long").alias("threshold_kmh"), F.col(f"_f{i}").alias("flagged"))
        for i, t in enumerate(settings.speed_thresholds_kmh)
    ])
    return one.select(F.inline(rows), "total_transitions")

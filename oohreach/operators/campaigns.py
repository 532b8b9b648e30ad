"""Measures over several days: reach of any period, returning commuters, and lasting changes of a billboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oohreach.functions.timecols import utc_date, utc_hour
from oohreach.operators.exposure import SITE_KEY
from oohreach.operators.panel import SHARED_ID

# Sketches of 2 ** 12 registers: a standard error of 1.6 %, and exact counts of a few hundred devices.
SKETCH_BITS = 12


def site_days(prox: DataFrame) -> DataFrame:
    """Impressions of each billboard and UTC day, and a sketch of its devices that can be merged with others."""
    rows = prox.where(F.col("within_100m") & F.col("datetime").isNotNull()).withColumn("day", utc_date("datetime"))
    return rows.groupBy(*SITE_KEY, "day").agg(F.count("*").alias("impressions"), F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))


def _with_class(rows: DataFrame, quads: DataFrame) -> DataFrame:
    classes = quads.select(F.col("billboard_id").alias("_id"), F.col("billboard_name").alias("_name"), "classification")
    return rows.join(classes, F.col("billboard_id").eqNullSafe(F.col("_id")) & F.col("billboard_name").eqNullSafe(F.col("_name"))).drop("_id", "_name")


def flight_reach(days: DataFrame, quads: DataFrame) -> DataFrame:
    """Impressions and estimated reach of each class over every period between two of its days, from stored ``days`` alone.

    A period adds one day's sketch to that of the period a day shorter.
    """
    daily = _with_class(days, quads).groupBy("classification", "day").agg(F.sum("impressions").alias("n"), F.hll_union_agg("devices").alias("devices"))
    starts = daily.select("classification", F.col("day").alias("first_day"))
    periods = starts.join(daily, "classification").where("day >= first_day")
    so_far = Window.partitionBy("classification", "first_day").orderBy("day")
    merged = periods.withColumn("impressions", F.sum("n").over(so_far)).withColumn("reach", F.hll_sketch_estimate(F.hll_union_agg("devices").over(so_far)))
    return merged.select("classification", "first_day", F.col("day").alias("last_day"), "impressions", F.least("reach", "impressions").alias("approx_reach"))


def commuter_recurrence(prox: DataFrame, quads: DataFrame) -> DataFrame:
    """Per class and hour of day, devices that pass a billboard and the share that does so on several days."""
    rows = prox.where(F.col("within_100m") & F.col("datetime").isNotNull() & (F.col("device_id") != SHARED_ID))
    day = utc_date("datetime")
    passers = rows.groupBy(*SITE_KEY, "device_id", utc_hour("datetime").alias("hour_of_day")).agg((F.min(day) < F.max(day)).alias("again"))
    counts = _with_class(passers, quads).groupBy("classification", "hour_of_day").agg(F.count("*").alias("passers"), F.count_if("again").alias("recurring_passers"))
    return counts.withColumn("recurring_pct", 100 * F.col("recurring_passers") / F.col("passers"))


DAYPARTS = ("00-06", "06-12", "12-18", "18-24")
ALL_DAY = "all day"


def site_pattern_changes(prox: DataFrame, false_alarms: float = 0.01, min_days: int = 2) -> DataFrame:
    """Billboards whose share of all visitors changes for good, over the whole day or in a quarter of it.

    Visitors are distinct devices of a billboard and day. What is expected of a
    day follows from the visitors of all billboards, so what happens to the
    whole network is no change. Weekdays are compared with weekdays and
    weekends with weekends, so their usual difference is none either. For each
    possible day of change, the likelihood of two shares is compared with that
    of one. ``false_alarms`` is the number of changes expected to be reported
    if there are none at all. Days before and after must be ``min_days`` or more.

    One row per changed series: the billboard, daypart, first day of the new
    level, visitors before and after, the factor of change and its score.
    """
    rows = prox.where(F.col("within_100m") & F.col("datetime").isNotNull() & (F.col("device_id") != SHARED_ID)).withColumn("day", utc_date("datetime"))
    quarter = F.element_at(F.array(*map(F.lit, DAYPARTS)), (F.floor(utc_hour("datetime") / 6) + 1).cast("int"))
    rows = rows.withColumn("daypart", F.explode(F.array(quarter, F.lit(ALL_DAY))))
    seen = rows.groupBy(*SITE_KEY, "daypart", "day").agg(F.count_distinct("device_id").alias("x"))
    return changed_shares(seen, [*SITE_KEY, "daypart"], "daypart", false_alarms, min_days)


def changed_shares(seen: DataFrame, series: list[str], network: str, false_alarms: float, min_days: int) -> DataFrame:
    """The most likely change of each of ``series`` in ``seen`` (and day, x) against all series of the same ``network``."""
    whole = seen.groupBy(network, "day").agg(F.sum("x").alias("all"))
    # Every series gets a row for every day; days on which it was not seen count as 0.
    names = [F.coalesce(F.col(c), F.lit("\0")).alias(f"_{c}") for c in series]
    own = seen.select(*names, "day", "x")
    dense = own.select(*[f"_{c}" for c in series]).distinct().join(whole.withColumnRenamed(network, f"_{network}"), f"_{network}")
    dense = dense.join(own, [*[f"_{c}" for c in series], "day"], "left").withColumn("x", F.coalesce("x", F.lit(0)))

    weekend = F.dayofweek("day").isin(1, 7)
    group = Window.partitionBy(*[f"_{c}" for c in series])
    before = group.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    for kind, chosen in (("week", ~weekend), ("end", weekend)):
        for name in ("x", "all"):
            value = F.when(chosen, F.col(name)).otherwise(0).cast("double")
            dense = dense.withColumn(f"{name}_{kind}_0", F.coalesce(F.sum(value).over(before), F.lit(0.0)))
            dense = dense.withColumn(f"{name}_{kind}_1", F.sum(value).over(group) - F.col(f"{name}_{kind}_0"))
    dense = dense.withColumn("days_0", F.count("*").over(before)).withColumn("days_1", F.count("*").over(group) - F.col("days_0"))

    def fit(x: Column, total: Column) -> Column:
        return F.when(x > 0, x * F.log(x / total)).otherwise(0.0)

    score, after, expected = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for kind in ("week", "end"):
        x0, x1, n0, n1 = (F.col(f"{name}_{kind}_{k}") for name in ("x", "all") for k in (0, 1))
        both = (n0 > 0) & (n1 > 0)
        score += F.when(both, fit(x0, n0) + fit(x1, n1) - fit(x0 + x1, n0 + n1)).otherwise(0.0)
        after += F.when(both, x1 * n0 / (n0 + n1)).otherwise(0.0)
        expected += F.when(both, x0 * n1 / (n0 + n1)).otherwise(0.0)
    tried = dense.withColumn("score", score).withColumn("factor", F.when(expected > 0, after / expected))
    best = tried.where((F.col("days_0") >= min_days) & (F.col("days_1") >= min_days)).groupBy(*[f"_{c}" for c in series]).agg(
        F.max_by(F.struct("day", F.expr("x_week_0 + x_end_0").cast("long").alias("visitors_before"), F.expr("x_week_1 + x_end_1").cast("long").alias("visitors_after"), "factor", "score"), F.struct("score", "day")).alias("best"))
    trials = dense.agg(F.greatest(F.count("*"), F.lit(1)).alias("trials"))
    found = best.crossJoin(F.broadcast(trials)).where(F.col("best.score") >= F.log(F.col("trials") / false_alarms))
    return found.select(*[F.when(F.col(f"_{c}") != "\0", F.col(f"_{c}")).alias(c) for c in series], F.col("best.day").alias("change_day"),
                        "best.visitors_before", "best.visitors_after", "best.factor", "best.score")

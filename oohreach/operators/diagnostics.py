"""Cross-checks of the method: stability, shares, rank agreement and audience ratios."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.geo import grid_label
from oohreach.operators.exposure import SITE_KEY, reach_thresholds


def fallback_coordinates(deduped: DataFrame, flagged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cells shared by two or more devices among large-drift groups: likely default GPS fixes."""
    keys = flagged.where(F.col("id").isNotNull() & F.col("datetime").isNotNull()).select(
        F.col("id").alias("_kid"), F.col("datetime").alias("_kdt"))
    rows = deduped.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).join(
        keys, on=(F.col("id") == F.col("_kid")) & (F.col("datetime") == F.col("_kdt")), how="left_semi")
    d = settings.grid_decimals
    return (rows.groupBy(grid_label("latitude", d).alias("grid_lat"), grid_label("longitude", d).alias("grid_long"))
            .agg(F.count_distinct("id", "datetime").alias("n_groups"), F.count_distinct("id").alias("n_devices"))
            .where(F.col("n_devices") >= 2))


def grid_stability(master: DataFrame, final: DataFrame, k: int = 10, settings: Settings = DEFAULT) -> DataFrame:
    """Ping counts of master's densest cells before and after the speed filter."""
    d = settings.grid_decimals

    def counts(df, name):
        return df.groupBy(grid_label("latitude", d).alias("grid_lat"), grid_label("longitude", d).alias("grid_long")) \
            .agg(F.count(F.lit(1)).alias(name))

    top = counts(master, "count_before").orderBy(F.col("count_before").desc(), F.col("grid_lat").asc_nulls_first(),
                                                 F.col("grid_long").asc_nulls_first()).limit(k)
    after = counts(final, "count_after").select(F.col("grid_lat").alias("_a_lat"), F.col("grid_long").alias("_a_lon"),
                                               "count_after")
    cond = F.col("grid_lat").eqNullSafe(F.col("_a_lat")) & F.col("grid_long").eqNullSafe(F.col("_a_lon"))
    return top.join(after, on=cond, how="left").select("grid_lat", "grid_long", "count_before", "count_after")


def coverage_share(billboards: DataFrame, settings: Settings = DEFAULT, radius_m: float | None = None) -> DataFrame:
    """Total 100 m circle area over the city area, ignoring overlap and location."""
    r = float(radius_m if radius_m is not None else max(settings.radii_m))
    n = billboards.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).agg(
        F.count_distinct("uuid").alias("n_sites"))
    covered = F.col("n_sites") * F.lit(math.pi * (r / 1000.0) ** 2)
    return n.select("n_sites", covered.alias("covered_km2"),
                    F.round(covered * 100.0 / F.lit(settings.city_area_km2), 2).alias("pct_covered"))


def _competition_rank(df: DataFrame, metric: str) -> DataFrame:
    """1 + number of rows with a strictly larger metric (ties share a rank)."""
    return df.withColumn("_rank", F.rank().over(Window.orderBy(F.col(metric).desc())).cast("long"))


def cross_radius_ranks(summ50: DataFrame, summ100: DataFrame, k: int = 10) -> DataFrame:
    """Each impression leader's rank at both radii (null where absent or below the top k)."""
    r50 = _competition_rank(summ50, "impressions").where(F.col("_rank") <= k).select(
        *[F.col(c).alias(f"_a_{c}") for c in SITE_KEY], F.col("_rank").alias("rank_50m"))
    r100 = _competition_rank(summ100, "impressions").where(F.col("_rank") <= k).select(
        *[F.col(c).alias(f"_b_{c}") for c in SITE_KEY], F.col("_rank").alias("rank_100m"))
    cond = F.col("_a_billboard_id").eqNullSafe(F.col("_b_billboard_id")) & F.col("_a_billboard_name").eqNullSafe(
        F.col("_b_billboard_name"))
    j = r50.join(r100, on=cond, how="full_outer")
    return j.select(
        F.when(F.col("rank_50m").isNotNull(), F.col("_a_billboard_id"))
        .otherwise(F.col("_b_billboard_id")).alias("billboard_id"),
        F.when(F.col("rank_50m").isNotNull(), F.col("_a_billboard_name"))
        .otherwise(F.col("_b_billboard_name")).alias("billboard_name"),
        "rank_50m", "rank_100m")


def consistent_top_sites(summ100: DataFrame, k: int = 10) -> DataFrame:
    """Sites in all three leader groups: impressions, reach and frequency among reliable-reach sites."""
    med = reach_thresholds(summ100).select("median_reach")
    by_imp = _competition_rank(summ100, "impressions").where(F.col("_rank") <= k).select(*SITE_KEY)
    by_reach = _competition_rank(summ100, "reach").where(F.col("_rank") <= k).select(*SITE_KEY)
    reliable = summ100.crossJoin(F.broadcast(med)).where(
        (F.col("reach") >= F.col("median_reach")) & F.col("frequency").isNotNull())
    by_freq = _competition_rank(reliable, "frequency").where(F.col("_rank") <= k).select(*SITE_KEY)
    return by_imp.intersect(by_reach).intersect(by_freq)


def top_sites_at_hour(classified: DataFrame, hour: int = 19, k: int = 10) -> DataFrame:
    return (classified.where(F.col("hour_of_day") == hour)
            .orderBy(F.col("impressions").desc(), *[F.col(c).asc_nulls_first() for c in SITE_KEY]).limit(k))


def gap_audience_ratio(gaps: DataFrame, summ100: DataFrame) -> DataFrame:
    """Devices in the busiest gap cell over the best site's reach."""
    g = gaps.where(F.col("is_opportunity_gap")).agg(
        F.max(F.struct("point_count", "unique_devices")).alias("_top")).select(
        F.col("_top.unique_devices").alias("gap_devices"))
    b = summ100.agg(F.max("reach").alias("best_reach"))
    return g.crossJoin(b).select(
        "gap_devices", "best_reach",
        F.when(F.col("best_reach") > 0, F.col("gap_devices") / F.col("best_reach")).alias("ratio"))

"""Exposure: the ping-to-site proximity table and the audience metrics built on it.

Impressions count proximity rows (every ping near a site, no deduplication
over time); reach counts distinct devices; frequency is their ratio rounded
exactly to two decimals. Sites with no exposure are absent, never zero, so
they do not move medians or class means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.ratios import rounded_ratio
from oohreach.functions.stats import exact_quantiles
from oohreach.functions.timecols import utc_date, utc_hour
from oohreach.operators.spatial import within_radius

SITE_KEY = ["billboard_id", "billboard_name"]
SUMMARY_COLUMNS = SITE_KEY + ["impressions", "reach", "frequency"]

PREMIUM = "Premium (High Reach, High Freq)"
AWARENESS = "Awareness Type (High Reach, Low Freq)"
RECALL = "Recall Type (Low Reach, High Freq)"
UNDERPERFORMING = "Underperforming (Low Reach, Low Freq)"


def proximity(final: DataFrame, billboards: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (site row, final ping) pair within the largest radius, with per-radius flags."""
    radius = max(settings.radii_m)
    sites = billboards.select(
        F.col("uuid").alias("billboard_id"),
        F.col("name").alias("billboard_name"),
        F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"),
    )
    pings = final.select(F.col("id").alias("device_id"), "datetime", "latitude", "longitude")
    pairs = within_radius(pings, sites, radius, settings=settings)
    flags = [(F.col("distance_meters") <= float(r)).alias(f"within_{r}m") for r in sorted(settings.radii_m)]
    return pairs.select(*SITE_KEY, "device_id", "datetime", "distance_meters", *flags)


def _audience(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("device_id").alias("reach"),
    ).withColumn("frequency", rounded_ratio("impressions", "reach"))


def summary(prox: DataFrame, radius_m: int) -> DataFrame:
    """Impressions, reach and frequency per exposed site at one radius."""
    return _audience(prox.where(F.col(f"within_{radius_m}m")), SITE_KEY).select(*SUMMARY_COLUMNS)


def radius_sensitivity(prox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Network totals per radius; a radius with no rows still gives zeros."""
    parts = []
    for r in sorted(settings.radii_m):
        sel = prox.where(F.col(f"within_{r}m"))
        parts.append(sel.agg(
            F.lit(f"{r}m").alias("radius"),
            F.count(F.lit(1)).alias("total_impressions"),
            F.count_distinct("device_id").alias("total_unique_devices_exposed"),
            F.count_distinct("billboard_id").alias("billboards_with_exposure"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k(df: DataFrame, metric: str, k: int = 10, tie_keys: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (nulls last), ties broken by the row key."""
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in (tie_keys or SITE_KEY)]
    return df.orderBy(*order).limit(k)


def reach_thresholds(summ: DataFrame) -> DataFrame:
    """Discrete median and lower quartile of reach over exposed sites."""
    q = exact_quantiles(summ, "reach", [0.5, 0.25], method="discrete")
    return q.select(F.col("q0").alias("median_reach"), F.col("q1").alias("p25_reach"))


def reliable_frequency_sites(summ: DataFrame) -> DataFrame:
    """Summary rows whose reach is at least the data's own median reach."""
    med = reach_thresholds(summ).select("median_reach")
    return summ.crossJoin(F.broadcast(med)).where(F.col("reach") >= F.col("median_reach")).drop("median_reach")


def quadrants(summ: DataFrame, radius_label: str) -> DataFrame:
    """Class of each exposed site against the interpolated medians of reach and frequency."""
    med = exact_quantiles(summ, "reach", [0.5], method="linear").select(F.col("q0").alias("reach_median"))
    fmed = exact_quantiles(summ, "frequency", [0.5], method="linear").select(F.col("q0").alias("freq_median"))
    hi_r = F.col("reach") >= F.col("reach_median")
    hi_f = F.coalesce(F.col("frequency") >= F.col("freq_median"), F.lit(False))
    cls = (F.when(hi_r & hi_f, PREMIUM).when(hi_r, AWARENESS).when(hi_f, RECALL).otherwise(UNDERPERFORMING))
    return (
        summ.crossJoin(F.broadcast(med)).crossJoin(F.broadcast(fmed))
        .select(
            F.lit(radius_label).alias("radius"),
            *SUMMARY_COLUMNS,
            F.substring("billboard_name", 1, 30).alias("short_name"),
            F.col("reach_median").cast("double").alias("reach_median"),
            F.col("freq_median").cast("double").alias("freq_median"),
            cls.alias("classification"),
        )
    )


def quadrant_counts(quads: DataFrame) -> DataFrame:
    return quads.groupBy("radius", "classification").agg(F.count(F.lit(1)).alias("n_sites"))


def hourly_exposure(prox: DataFrame, radius_m: int = 100) -> DataFrame:
    sel = prox.where(F.col(f"within_{radius_m}m")).withColumn("hour_of_day", utc_hour("datetime"))
    return sel.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("total_impressions"),
        F.count_distinct("device_id").alias("total_reach"),
    )


def peak_trough(df: DataFrame, metric: str, key: str = "hour_of_day") -> DataFrame:
    """Rows ``peak`` and ``lowest``: the key with the largest and smallest metric, earliest key on ties."""
    valid = df.where(F.col(key).isNotNull() & F.col(metric).isNotNull())
    agg = valid.agg(
        F.min(F.struct((-F.col(metric)).alias("m"), F.col(key).alias("k"))).alias("_peak"),
        F.min(F.struct(F.col(metric).alias("m"), F.col(key).alias("k"))).alias("_low"),
    ).where(F.col("_peak").isNotNull())
    rows = F.array(
        F.struct(F.lit("peak").alias("kind"), F.col("_peak.k").alias(key), (-F.col("_peak.m")).alias(metric)),
        F.struct(F.lit("lowest").alias("kind"), F.col("_low.k").alias(key), F.col("_low.m").alias(metric)),
    )
    return agg.select(F.inline(rows))


def site_hourly_exposure(prox: DataFrame, radius_m: int = 100) -> DataFrame:
    sel = prox.where(F.col(f"within_{radius_m}m")).withColumn("hour_of_day", utc_hour("datetime"))
    return sel.groupBy(*SITE_KEY, "hour_of_day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("device_id").alias("reach"),
    )


def site_hourly_classified(hourly: DataFrame, quads_main: DataFrame) -> DataFrame:
    """Attach each site's whole-period class, joined on billboard_id alone (null matches null)."""
    classes = quads_main.select(F.col("billboard_id").alias("_cid"), "classification")
    return hourly.join(classes, on=F.col("billboard_id").eqNullSafe(F.col("_cid")), how="left").drop(
        "_cid")


def class_hourly_mean(classified: DataFrame) -> DataFrame:
    """Mean impressions over the sites active in each class and hour (idle sites are not zeros)."""
    return (
        classified.where(F.col("classification").isNotNull() & F.col("hour_of_day").isNotNull())
        .groupBy("classification", "hour_of_day")
        .agg(F.avg("impressions").alias("avg_impressions"))
    )


def class_peak_hour(means: DataFrame) -> DataFrame:
    """Best hour per class; the earliest hour wins a tie."""
    w = Window.partitionBy("classification").orderBy(F.col("avg_impressions").desc(), F.col("hour_of_day").asc())
    return means.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def class_hour_detail(classified: DataFrame, cls: str = UNDERPERFORMING, hour: int = 19) -> DataFrame:
    return (
        classified.where((F.col("classification") == cls) & (F.col("hour_of_day") == hour))
        .select(*SITE_KEY, "impressions")
        .orderBy(F.col("impressions").desc(), *SITE_KEY)
    )


def class_hour_summary(quads_main: DataFrame, detail: DataFrame, cls: str = UNDERPERFORMING) -> DataFrame:
    size = quads_main.where(F.col("classification") == cls).agg(F.count(F.lit(1)).alias("class_sites"))
    act = detail.agg(
        F.count(F.lit(1)).alias("active_sites"),
        F.avg("impressions").alias("avg_impressions"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("total_impressions"),
    )
    return size.crossJoin(act).select("class_sites", "active_sites", "avg_impressions", "total_impressions")


def daily_site_exposure(prox: DataFrame, radius_m: int = 100) -> DataFrame:
    sel = prox.where(F.col(f"within_{radius_m}m")).withColumn("day", utc_date("datetime"))
    return _audience(sel, SITE_KEY + ["day"]).select(*SITE_KEY, "day", "impressions", "reach", "frequency")


def weekday_weekend_exposure(prox: DataFrame, radius_m: int = 100) -> DataFrame:
    sel = prox.where(F.col(f"within_{radius_m}m") & F.col("datetime").isNotNull()).withColumn(
        "day", utc_date("datetime"))
    # dayofweek: 1 = Sunday, 7 = Saturday.
    sel = sel.withColumn("day_type", F.when(F.dayofweek("day").isin(1, 7), "weekend").otherwise("weekday"))
    return sel.groupBy(*SITE_KEY, "day_type").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("device_id").alias("reach"),
        F.count_distinct("day").alias("active_days"),
    )


def class_network_reach(prox: DataFrame, quads_main: DataFrame, radius_m: int = 100) -> DataFrame:
    """Sites, impressions and distinct devices across each whole class."""
    classes = quads_main.select(*[F.col(c).alias(f"_q_{c}") for c in SITE_KEY], "classification")
    cond = F.col("billboard_id").eqNullSafe(F.col("_q_billboard_id")) & F.col("billboard_name").eqNullSafe(
        F.col("_q_billboard_name"))
    sel = prox.where(F.col(f"within_{radius_m}m")).join(classes, on=cond, how="inner")
    flows = sel.groupBy("classification").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("device_id").alias("reach"))
    sizes = quads_main.groupBy("classification").agg(F.count(F.lit(1)).alias("n_sites"))
    return sizes.join(flows, on="classification", how="left").select(
        "classification", "n_sites",
        F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
        F.coalesce("reach", F.lit(0)).cast("long").alias("reach"),
    )


def approx_site_reach(prox: DataFrame, radius_m: int = 100, rsd: float = 0.01) -> DataFrame:
    """Exact impressions with a HyperLogLog++ reach estimate, never above impressions."""
    sel = prox.where(F.col(f"within_{radius_m}m"))
    agg = sel.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("device_id", rsd).alias("_est"),
    )
    return agg.select(*SITE_KEY, "impressions", F.least("_est", "impressions").cast("long").alias("approx_reach"))

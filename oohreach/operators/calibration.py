"""Estimates that correct for how the data was collected.

* Provider triangulation: each data provider sees only part of the devices
  in the market, and reach counted from one feed inherits that feed's
  coverage bias. Treating two providers as two independent captures of the
  same population gives the Chapman (bias-corrected Lincoln-Petersen)
  estimate of the devices neither saw, and with it each provider's coverage.
* Radius calibration: a radius tuned in one dense city over- or
  under-counts exposure elsewhere. Per city, candidate radii are scored by
  the mean reach they give a site, and the smallest radius whose mean reach
  reaches the home city's at its standard radius is chosen. Where none does,
  the radius follows from device density: reach grows with density times area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.operators.spatial import broadcast_checked, within_radius

# Advertising id sent by handsets with ad tracking off; many handsets share it, so it is not one device.
ZEROED_ID = "00000000-0000-0000-0000-000000000000"


def device_key(c) -> F.Column:
    """Device id compared case-insensitively and without surrounding spaces."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def provider_devices(raw: DataFrame, batches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (provider, device) pairs; null and zeroed ids are not devices."""
    man = broadcast_checked(batches.select("batch_id", "provider"), settings.max_broadcast_rows,
                            what="delivery manifest")
    dev = device_key("id")
    return (raw.select("batch_id", dev.alias("device")).where(F.col("device").isNotNull() & (F.col("device") != ZEROED_ID))
            .join(man, on="batch_id", how="inner").select("provider", "device").distinct())


def provider_triangulation(raw: DataFrame, batches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per provider pair (a < b) sharing a device: devices each saw, overlap and the Chapman estimate.

    Coverage of a provider is its devices over the estimate. The pair join
    is on the device after ``distinct``, so a device joins at most once per
    provider and the pairs per device are bounded by the number of providers.
    Providers with no device in common give no overlap to estimate from.
    """
    pd_ = provider_devices(raw, batches, settings)
    sizes = pd_.groupBy("provider").agg(F.count(F.lit(1)).alias("devices"))
    a = pd_.select(F.col("provider").alias("provider_a"), "device")
    b = pd_.select(F.col("provider").alias("provider_b"), "device")
    overlap = (a.join(b, on="device", how="inner").where(F.col("provider_a") < F.col("provider_b"))
               .groupBy("provider_a", "provider_b").agg(F.count(F.lit(1)).alias("overlap_devices")))
    out = (overlap
           .join(sizes.select(F.col("provider").alias("provider_a"), F.col("devices").alias("devices_a")),
                 on="provider_a", how="inner")
           .join(sizes.select(F.col("provider").alias("provider_b"), F.col("devices").alias("devices_b")),
                 on="provider_b", how="inner"))
    est = ((F.col("devices_a") + 1) * (F.col("devices_b") + 1) / (F.col("overlap_devices") + 1)) - 1
    return out.select(
        "provider_a", "provider_b", "devices_a", "devices_b", "overlap_devices",
        (F.col("devices_a") + F.col("devices_b") - F.col("overlap_devices")).alias("union_devices"),
        F.round(est, 1).alias("estimated_devices"),
        F.round(F.col("devices_a") / est, 4).alias("coverage_a"),
        F.round(F.col("devices_b") / est, 4).alias("coverage_b"),
    )


def radius_calibration(final: DataFrame, billboards: DataFrame, cities: DataFrame,
                       candidates_m: tuple[int, ...] = (25, 50, 75, 100, 125, 150, 200, 250, 300),
                       home_city: str = "Jakarta", home_radius_m: int = 100,
                       settings: Settings = DEFAULT) -> DataFrame:
    """One row per (city, candidate radius): sites, device density, mean reach per site and the choice.

    Sites are placed in a city by its bounding box; density is distinct
    devices per km2 inside the box. One radius join at the largest candidate
    serves every smaller radius, so the pings are joined once. A city with
    sites where no candidate reaches the target gets one more row, without a
    measured reach, for the radius that its density asks for (or twice the
    largest candidate if no device was seen there).
    """
    # city_bounds is a reference table of one row per city.
    boxes = F.broadcast(cities.select("city", "lat_min", "lat_max", "lon_min", "lon_max", "area_km2"))
    sites = billboards.select(F.col("uuid").alias("site_uuid"), F.col("latitude").alias("site_latitude"),
                              F.col("longitude").alias("site_longitude"))
    site_in = (F.col("site_latitude").between(F.col("lat_min"), F.col("lat_max"))
               & F.col("site_longitude").between(F.col("lon_min"), F.col("lon_max")))
    placed = sites.join(boxes, on=site_in, how="inner").select("city", "site_uuid", "site_latitude", "site_longitude")
    n_sites = placed.groupBy("city").agg(F.countDistinct("site_uuid").alias("sites"))

    # A null id is no device.
    pings = final.where(F.col("id").isNotNull()).select(F.col("id").alias("device_id"), "latitude", "longitude")
    ping_in = (F.col("latitude").between(F.col("lat_min"), F.col("lat_max"))
               & F.col("longitude").between(F.col("lon_min"), F.col("lon_max")))
    density = (pings.join(boxes, on=ping_in, how="inner").groupBy("city", "area_km2")
               .agg(F.count_distinct("device_id").alias("devices"))
               .select("city", (F.col("devices") / F.col("area_km2")).alias("devices_per_km2")))

    radii = sorted(candidates_m)
    pairs = within_radius(pings, placed, float(radii[-1]), settings=settings)
    # Per (site, device) the nearest approach decides the smallest radius that counts the device;
    # a running sum over the radii then gives every radius's reach from one aggregation.
    nearest = pairs.groupBy("city", "site_uuid", "device_id").agg(F.min("distance_meters").alias("_d"))
    bucket = None
    for r in reversed(radii):
        bucket = F.when(F.col("_d") <= float(r), F.lit(r)) if bucket is None else \
            F.when(F.col("_d") <= float(r), F.lit(r)).otherwise(bucket)
    first_hits = nearest.groupBy("city", bucket.alias("radius_m")).agg(F.count(F.lit(1)).alias("_new"))
    running = Window.partitionBy("city").orderBy("radius_m").rowsBetween(Window.unboundedPreceding, 0)
    grid = cities.select("city", F.explode(F.array(*[F.lit(r) for r in radii])).alias("radius_m"))
    table = (grid.join(n_sites, on="city", how="left").join(density, on="city", how="left")
             .join(first_hits, on=["city", "radius_m"], how="left")
             .withColumn("total_reach", F.sum(F.coalesce("_new", F.lit(0))).over(running))
             .withColumn("sites", F.coalesce("sites", F.lit(0).cast("long")))
             .withColumn("mean_reach", F.when(F.col("sites") > 0,
                                              F.coalesce("total_reach", F.lit(0)) / F.col("sites"))))
    # The target is one row; it reaches every row through a broadcast join on a constant key.
    target = (table.where((F.col("city") == home_city) & (F.col("radius_m") == home_radius_m))
              .select(F.lit(1).alias("_k"), F.col("mean_reach").alias("target_mean_reach")))
    scored = table.withColumn("_k", F.lit(1)).join(F.broadcast(target), on="_k", how="left").drop("_k").withColumn(
        "meets_target", F.coalesce(F.col("mean_reach") >= F.col("target_mean_reach"), F.lit(False)))
    first_ok = (scored.where("meets_target").groupBy("city").agg(F.min("radius_m").alias("chosen_radius_m")))
    rated = scored.join(first_ok, on="city", how="left").withColumn("chosen", F.coalesce(F.col("radius_m") == F.col("chosen_radius_m"), F.lit(False)))
    home = table.where(F.col("city") == home_city).select(F.lit(1).alias("_k"), F.col("devices_per_km2").alias("_home")).distinct()
    from_density = F.ceil(home_radius_m * F.sqrt(F.col("_home") / F.col("devices_per_km2")) / 25) * 25
    further = (rated.where((F.col("radius_m") == radii[-1]) & F.col("chosen_radius_m").isNull() & (F.col("sites") > 0))
               .withColumn("_k", F.lit(1)).join(F.broadcast(home), on="_k", how="left")
               .withColumn("radius_m", F.greatest(F.lit(radii[-1] + 25), F.coalesce(from_density, F.lit(2 * radii[-1]))).cast("int"))
               .withColumn("mean_reach", F.lit(None).cast("double")).withColumn("chosen", F.lit(True)))
    columns = ["city", "radius_m", "sites", F.round("devices_per_km2", 3).alias("devices_per_km2"), F.round("mean_reach", 3).alias("mean_reach"),
               F.round("target_mean_reach", 3).alias("target_mean_reach"), "meets_target", "chosen"]
    return rated.select(*columns).unionByName(further.select(*columns))


def multi_provider_site_reach(prox: DataFrame, raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Per site, devices seen by any provider and an estimate (bias-corrected Chao2) that adds those none saw.

    A provider saw a device at a site if it delivered a ping of that device
    with the time of one of the site's rows. Sites that no provider's device
    came near have zeros.
    """
    site = ["billboard_id", "billboard_name"]
    visits = prox.where("device_id is not null").select(*site, "device_id", "datetime").distinct()
    sent = (raw.where("id is not null").join(batches.select("batch_id", "provider"), "batch_id")
            .select("id", F.col("datetime").alias("sent_datetime"), "provider").distinct())
    # The time is part of the key, so an id that many handsets share spreads over many tasks.
    seen = visits.join(sent, (F.col("device_id") == F.col("id")) & F.col("datetime").eqNullSafe(F.col("sent_datetime"))).select(*site, "device_id", "provider").distinct()
    by_device = seen.groupBy(*site, "device_id").agg(F.count(F.lit(1)).alias("providers"))
    by_provider = seen.groupBy(*site, "provider").agg(F.count(F.lit(1)).alias("devices"))
    none = F.lit(None).cast("long")
    rows = (prox.select(*site).distinct().select(*site, none.alias("providers"), none.alias("devices"))
            .union(by_device.select(*site, "providers", none)).union(by_provider.select(*site, none, "devices")))
    counts = rows.groupBy(*site).agg(
        F.count("providers").alias("observed_reach"), F.coalesce(F.max("devices"), F.lit(0)).cast("long").alias("best_single_reach"),
        F.count_if(F.col("providers") == 1).alias("seen_by_one"), F.count_if(F.col("providers") == 2).alias("seen_by_two"))
    m, one, two = F.greatest("m", F.lit(1)), F.col("seen_by_one"), F.col("seen_by_two")
    return counts.crossJoin(batches.agg(F.count_distinct("provider").alias("m"))).select(
        *site, "observed_reach", "best_single_reach", "seen_by_one", "seen_by_two",
        (F.col("observed_reach") + (m - 1) / m * one * (one - 1) / (2 * (two + 1))).alias("estimated_reach"))

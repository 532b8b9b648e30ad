"""One function per report, each taking (spark, data_dir) and returning a lazy DataFrame.

``data_dir`` holds the input tables ``pings``, ``billboards``, ``ping_batches``
and ``city_bounds``. Tables that many jobs need (master, final, proximity...)
are stored once for each state of the input and read back, so filters and
projections reach their Parquet scans too. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.operators import calibration, campaigns, cleaning, delivery, diagnostics, exposure, gaps, mobility, panel, people, planning, quality, sequence, zones
from oohreach.operators.spatial import within_radius
from oohreach.plans import incremental, refresh, restatement
from oohreach.session import job_dir
from oohreach.sources import ingest, tables, versions


class Inputs:
    """Lazily built shared stages of one job over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.dir = data_dir
        self.s = settings
        self._cache: dict[str, object] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw(self) -> DataFrame:
        return self._get("raw", lambda: tables.read_pings(self.spark, self.dir))

    @property
    def sites(self) -> DataFrame:
        return self._get("sites", lambda: tables.read_billboards(self.spark, self.dir))

    @property
    def batches(self) -> DataFrame:
        return self._get("batches", lambda: tables.read_batches(self.spark, self.dir))

    @property
    def cities(self) -> DataFrame:
        return self._get("cities", lambda: tables.read_city_bounds(self.spark, self.dir))

    @property
    def stored(self) -> refresh.StoredTables:
        return self._get("stored", lambda: refresh.StoredTables(self.spark, self.dir, self.s))

    @property
    def deduped(self) -> DataFrame:
        return self._get("deduped", lambda: cleaning.dedup_exact(self.raw))

    @property
    def flagged_keys(self) -> DataFrame:
        return self._get("flagged", lambda: cleaning.large_drift_keys(self.deduped, self.s))

    @property
    def master(self) -> DataFrame:
        return self._get("master", lambda: self.stored.read("master"))

    @property
    def transitions(self) -> DataFrame:
        return self._get("transitions", lambda: sequence.transitions(self.master, self.s))

    @property
    def final(self) -> DataFrame:
        return self._get("final", lambda: self.stored.read("final"))

    @property
    def grid(self) -> DataFrame:
        return self._get("grid", lambda: self.stored.read("grid"))

    @property
    def prox(self) -> DataFrame:
        return self._get("prox", lambda: self.stored.read("proximity"))

    def summary(self, radius: int) -> DataFrame:
        return self._get(f"summary{radius}", lambda: self.stored.read(f"summary_{radius}m"))

    @property
    def summary_main(self) -> DataFrame:
        return self.summary(max(self.s.radii_m))

    @property
    def quads_main(self) -> DataFrame:
        r = max(self.s.radii_m)
        return self._get("quads_main", lambda: exposure.quadrants(self.summary(r), f"{r}m"))

    @property
    def gaps(self) -> DataFrame:
        return self._get("gaps", lambda: self.stored.read("gaps"))

    @property
    def per_device(self) -> DataFrame:
        return self._get("per_device", lambda: mobility.records_per_device(self.master))

    @property
    def by_os(self) -> DataFrame:
        return self._get("by_os", lambda: mobility.hourly_activity_by_os(self.master))

    @property
    def site_hourly(self) -> DataFrame:
        return self._get("site_hourly", lambda: exposure.site_hourly_exposure(self.prox, max(self.s.radii_m)))

    @property
    def classified(self) -> DataFrame:
        return self._get("classified", lambda: exposure.site_hourly_classified(self.site_hourly, self.quads_main))


# ---------------------------------------------------------------- sources
def ingest_pings(spark, data_dir):
    """Write the raw ping table from every delivery and check loaded against declared row counts."""
    return ingest.ingest_all(spark, data_dir, job_dir(spark, data_dir, "raw_pings"))


def load_new_batches(spark, data_dir):
    """Load the deliveries not yet loaded and return the raw table."""
    raw_dir = job_dir(spark, data_dir, "raw_incremental")
    ingest.load_new_deliveries(spark, data_dir, raw_dir)
    return ingest.raw_table(spark, raw_dir)


def exposure_refresh(spark, data_dir):
    """Rebuild and publish the seven stored tables; one row count per table."""
    return refresh.refresh(spark, data_dir, job_dir(spark, data_dir, "exposure"))


def _input_folder(spark, data_dir, name, *inputs):
    """A folder for tables that are brought up to date step by step; other input files get another one."""
    identity = versions.identity_of(spark, [tables.table_path(data_dir, x) for x in inputs], DEFAULT)
    return job_dir(spark, data_dir, f"{name}-{identity}")


def incremental_exposure_refresh(spark, data_dir):
    """Take in the deliveries date by date; sizes of the stored tables after each date."""
    i = Inputs(spark, data_dir)
    folder = _input_folder(spark, data_dir, "by-date", "pings", "ping_batches", "billboards")
    return incremental.refresh_by_date(spark, i.raw, i.batches, i.sites, folder, i.s)


def late_window_restatement(spark, data_dir):
    """Hourly billboard exposure before and after late pings are counted, for the windows they fall into."""
    i = Inputs(spark, data_dir)
    folder = _input_folder(spark, data_dir, "hours", "pings", "ping_batches", "billboards")
    restatement.publish_hours(spark, i.raw, i.batches, i.sites, folder, i.s)
    return restatement.restate_hours(spark, delivery.late_ping_quarantine(i.raw, i.batches, i.s), i.sites, folder, i.s)


def site_catalog(spark, data_dir):
    return tables.site_catalog(Inputs(spark, data_dir).sites)


def table_profile(spark, data_dir):
    """Columns and row counts of the tables exactly as they are stored."""
    paths = {name: tables.table_path(data_dir, name) for name in ("pings", "billboards")}
    return quality.table_profile({name: spark.read.parquet(path) for name, path in paths.items()},
                                 {name: versions.required_columns(spark, path) for name, path in paths.items()})


# ---------------------------------------------------------------- profiling
def site_missing_values(spark, data_dir):
    return quality.site_missing_values(Inputs(spark, data_dir).sites)


def ping_missing_values(spark, data_dir):
    return quality.ping_missing_values(Inputs(spark, data_dir).raw)


def site_exact_duplicates(spark, data_dir):
    return quality.site_exact_duplicates(Inputs(spark, data_dir).sites)


def ping_exact_duplicates(spark, data_dir):
    return quality.ping_exact_duplicates(Inputs(spark, data_dir).raw)


def site_key_duplicates(spark, data_dir):
    return quality.site_key_duplicates(Inputs(spark, data_dir).sites)


def ping_key_duplicates(spark, data_dir):
    return quality.ping_key_duplicates(Inputs(spark, data_dir).raw)


def duplicate_drift_classes(spark, data_dir):
    return quality.duplicate_drift_classes(Inputs(spark, data_dir).raw)


def site_coordinate_status(spark, data_dir):
    return quality.site_coordinate_status(Inputs(spark, data_dir).sites)


def ping_coordinate_status(spark, data_dir):
    return quality.ping_coordinate_status(Inputs(spark, data_dir).raw)


def site_name_sample(spark, data_dir):
    return quality.site_name_sample(Inputs(spark, data_dir).sites)


def os_distribution(spark, data_dir):
    return quality.os_distribution(Inputs(spark, data_dir).raw)


def distinct_timestamps(spark, data_dir):
    return quality.distinct_timestamps(Inputs(spark, data_dir).raw)


def date_range(spark, data_dir):
    return quality.date_range(Inputs(spark, data_dir).raw)


def site_name_location_check(spark, data_dir):
    return quality.site_name_location_check(Inputs(spark, data_dir).sites)


# ---------------------------------------------------------------- cleaning
def dedup_exact(spark, data_dir):
    return Inputs(spark, data_dir).deduped


def large_drift_keys(spark, data_dir):
    return Inputs(spark, data_dir).flagged_keys


def drop_large_drift(spark, data_dir):
    i = Inputs(spark, data_dir)
    return cleaning.drop_large_drift(i.deduped, i.flagged_keys)


def reconcile_pings(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("master")


def ping_transitions(spark, data_dir):
    return Inputs(spark, data_dir).transitions


def fastest_transitions(spark, data_dir):
    return sequence.fastest_transitions(Inputs(spark, data_dir).transitions)


def speed_anomaly_summary(spark, data_dir):
    return sequence.speed_anomaly_summary(Inputs(spark, data_dir).transitions)


def speed_anomalies(spark, data_dir):
    return sequence.speed_anomalies(Inputs(spark, data_dir).transitions)


def drop_speed_anomalies(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("final")


def cleaning_audit(spark, data_dir):
    """Rows of the stored master and final tables."""
    i = Inputs(spark, data_dir)
    return i.master.agg(F.count(F.lit(1)).alias("before_count")).crossJoin(i.final.agg(F.count(F.lit(1)).alias("after_count")))


def iterative_speed_filter(spark, data_dir):
    i = Inputs(spark, data_dir)
    return sequence.iterative_speed_filter(i.master, i.s)


def speed_threshold_sensitivity(spark, data_dir):
    return sequence.speed_threshold_sensitivity(Inputs(spark, data_dir).transitions)


def fallback_coordinates(spark, data_dir):
    i = Inputs(spark, data_dir)
    return diagnostics.fallback_coordinates(i.deduped, i.flagged_keys, i.s)


# ---------------------------------------------------------------- mobility
def hourly_activity(spark, data_dir):
    return mobility.hourly_activity(Inputs(spark, data_dir).master)


def hourly_activity_by_os(spark, data_dir):
    return Inputs(spark, data_dir).by_os


def hourly_os_pivot(spark, data_dir):
    i = Inputs(spark, data_dir)
    return mobility.hourly_os_pivot(i.by_os, i.s)


def hourly_os_share(spark, data_dir):
    return mobility.hourly_os_share(Inputs(spark, data_dir).by_os)


def activity_peak_trough(spark, data_dir):
    return exposure.peak_trough(mobility.hourly_activity(Inputs(spark, data_dir).master), "total_records")


def approx_hourly_unique_devices(spark, data_dir):
    return mobility.approx_hourly_unique_devices(Inputs(spark, data_dir).master)


def grid_density(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("grid")


def densest_cells(spark, data_dir):
    return mobility.densest_cells(Inputs(spark, data_dir).grid, 10)


def grid_stability(spark, data_dir):
    i = Inputs(spark, data_dir)
    return diagnostics.grid_stability(i.master, i.final, 10, i.s)


def records_per_device(spark, data_dir):
    return Inputs(spark, data_dir).per_device


def record_count_distribution(spark, data_dir):
    return mobility.record_count_distribution(Inputs(spark, data_dir).per_device)


def record_count_quantiles(spark, data_dir):
    return mobility.record_count_quantiles(Inputs(spark, data_dir).per_device)


def approx_record_count_quantiles(spark, data_dir):
    return mobility.approx_record_count_quantiles(Inputs(spark, data_dir).per_device)


def record_count_describe(spark, data_dir):
    return mobility.record_count_describe(Inputs(spark, data_dir).per_device)


def record_count_histogram(spark, data_dir):
    return mobility.record_count_histogram(Inputs(spark, data_dir).per_device, 50)


def speed_histogram(spark, data_dir):
    from oohreach.functions.stats import equal_width_histogram

    anomalies = sequence.speed_anomalies(Inputs(spark, data_dir).transitions)
    return equal_width_histogram(anomalies, "implied_speed_kmh", 40)


# ---------------------------------------------------------------- exposure
def exposure_proximity(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("proximity")


def exposure_summary_100m(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("summary_100m")


def exposure_summary_50m(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("summary_50m")


def radius_sensitivity(spark, data_dir):
    return exposure.radius_sensitivity(Inputs(spark, data_dir).prox)


def top_sites_by_impressions(spark, data_dir):
    return exposure.top_k(Inputs(spark, data_dir).summary_main, "impressions", 10)


def top_sites_by_reach(spark, data_dir):
    return exposure.top_k(Inputs(spark, data_dir).summary_main, "reach", 10)


def top_sites_by_frequency(spark, data_dir):
    return exposure.top_k(Inputs(spark, data_dir).summary_main, "frequency", 10)


def reach_thresholds(spark, data_dir):
    return exposure.reach_thresholds(Inputs(spark, data_dir).summary_main)


def top_sites_by_reliable_frequency(spark, data_dir):
    return exposure.top_k(exposure.reliable_frequency_sites(Inputs(spark, data_dir).summary_main), "frequency", 10)


def site_quadrants(spark, data_dir):
    i = Inputs(spark, data_dir)
    parts = [exposure.quadrants(i.summary(r), f"{r}m") for r in sorted(i.s.radii_m)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quadrant_counts(spark, data_dir):
    return exposure.quadrant_counts(site_quadrants(spark, data_dir))


def approx_site_reach(spark, data_dir):
    return exposure.approx_site_reach(Inputs(spark, data_dir).prox)


def daily_site_exposure(spark, data_dir):
    return exposure.daily_site_exposure(Inputs(spark, data_dir).prox)


def weekday_weekend_exposure(spark, data_dir):
    return exposure.weekday_weekend_exposure(Inputs(spark, data_dir).prox)


def class_network_reach(spark, data_dir):
    i = Inputs(spark, data_dir)
    return exposure.class_network_reach(i.prox, i.quads_main)


def city_exposure_summary(spark, data_dir):
    """Per city, exposure with the city's own radius, for sites inside the city's box."""
    i = Inputs(spark, data_dir)
    cities = i.cities
    # city_bounds is a small reference table (one row per city); its largest radius sizes the search cells.
    max_r = cities.agg(F.max("radius_m")).first()[0]
    sites = i.sites.select(F.col("uuid").alias("site_uuid"), F.col("latitude").alias("site_latitude"),
                           F.col("longitude").alias("site_longitude"))
    in_box = (F.col("site_latitude").between(F.col("lat_min"), F.col("lat_max"))
              & F.col("site_longitude").between(F.col("lon_min"), F.col("lon_max")))
    placed = sites.join(F.broadcast(cities.select("city", "lat_min", "lat_max", "lon_min", "lon_max", "radius_m")),
                        on=in_box, how="inner").select("site_uuid", "site_latitude", "site_longitude", "city",
                                                       F.col("radius_m").alias("site_radius_m"))
    n_sites = placed.groupBy("city").agg(F.count(F.lit(1)).alias("n_sites"))
    if max_r is None:
        pairs_agg = None
    else:
        pings = i.final.select(F.col("id").alias("device_id"), "latitude", "longitude")
        pairs = within_radius(pings, placed, "site_radius_m", max_radius_m=float(max_r), settings=i.s)
        pairs_agg = pairs.groupBy("city").agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_distinct("device_id").alias("reach"),
            F.count_distinct("site_uuid").alias("exposed_sites"),
        )
    out = cities.select("city", "radius_m").join(n_sites, on="city", how="left")
    if pairs_agg is not None:
        out = out.join(pairs_agg, on="city", how="left")
    z = F.lit(0).cast("long")
    cols = [F.coalesce(F.col(c), z).alias(c) if c in out.columns else z.alias(c)
            for c in ["n_sites", "impressions", "reach", "exposed_sites"]]
    return out.select("city", "radius_m", *cols)


# ---------------------------------------------------------------- dayparts
def hourly_exposure(spark, data_dir):
    return exposure.hourly_exposure(Inputs(spark, data_dir).prox)


def exposure_peak_trough(spark, data_dir):
    return exposure.peak_trough(exposure.hourly_exposure(Inputs(spark, data_dir).prox), "total_impressions")


def site_hourly_exposure(spark, data_dir):
    return Inputs(spark, data_dir).site_hourly


def site_hourly_classified(spark, data_dir):
    return Inputs(spark, data_dir).classified


def class_hourly_mean(spark, data_dir):
    return exposure.class_hourly_mean(Inputs(spark, data_dir).classified)


def class_peak_hour(spark, data_dir):
    return exposure.class_peak_hour(exposure.class_hourly_mean(Inputs(spark, data_dir).classified))


def class_hour_detail(spark, data_dir):
    return exposure.class_hour_detail(Inputs(spark, data_dir).classified)


def class_hour_summary(spark, data_dir):
    i = Inputs(spark, data_dir)
    return exposure.class_hour_summary(i.quads_main, exposure.class_hour_detail(i.classified))


def top_sites_at_hour(spark, data_dir):
    return diagnostics.top_sites_at_hour(Inputs(spark, data_dir).classified)


# ---------------------------------------------------------------- gaps
def opportunity_gap(spark, data_dir):
    return Inputs(spark, data_dir).stored.replace("gaps")


def top_gap_zones(spark, data_dir):
    return gaps.top_gap_zones(Inputs(spark, data_dir).gaps)


def gap_summary(spark, data_dir):
    return gaps.gap_summary(Inputs(spark, data_dir).gaps)


def gap_distance_bands(spark, data_dir):
    i = Inputs(spark, data_dir)
    return gaps.gap_distance_bands(gaps.top_gap_zones(i.gaps), i.s)


def map_layers(spark, data_dir):
    i = Inputs(spark, data_dir)
    return gaps.map_layers(i.grid, i.sites, gaps.top_gap_zones(i.gaps))


def gap_audience_ratio(spark, data_dir):
    i = Inputs(spark, data_dir)
    return diagnostics.gap_audience_ratio(i.gaps, i.summary_main)


# ---------------------------------------------------------------- planning
def campaign_site_selection(spark, data_dir):
    """Ten sites that together reach the most devices, each device counted once."""
    return planning.campaign_site_selection(Inputs(spark, data_dir).prox)


def expansion_plan(spark, data_dir):
    """Positions for new sites in uncovered areas, by the devices they would reach."""
    i = Inputs(spark, data_dir)
    return planning.expansion_plan(i.gaps, i.final, settings=i.s)


def gap_zones(spark, data_dir):
    """Neighbouring busy gap cells as whole expansion zones."""
    i = Inputs(spark, data_dir)
    return zones.gap_zones(i.gaps, i.master, i.summary_main, i.s)


# ---------------------------------------------------------------- campaigns
def flight_reach(spark, data_dir):
    """Reach of each class over every period, from the stored summaries of billboards and days."""
    i = Inputs(spark, data_dir)
    return campaigns.flight_reach(i.stored.read("site_days"), i.quads_main)


def commuter_recurrence(spark, data_dir):
    """Share of passers that come again at the same hour of another day, per class and hour."""
    i = Inputs(spark, data_dir)
    return campaigns.commuter_recurrence(i.prox, i.quads_main)


def site_pattern_changes(spark, data_dir):
    """Billboards whose share of visitors changes lastingly, over the day or in a part of it."""
    return campaigns.site_pattern_changes(Inputs(spark, data_dir).prox)


# ---------------------------------------------------------------- panels
def site_visits(spark, data_dir):
    """Visits of panel devices to billboards, with the time they stay."""
    i = Inputs(spark, data_dir)
    return panel.site_visits(panel.fixes(tables.read_panel(spark, data_dir)), i.sites, settings=i.s)


def pass_by_exposure(spark, data_dir):
    """Billboards that panel devices pass between two fixes."""
    i = Inputs(spark, data_dir)
    return panel.pass_by_exposure(panel.fixes(tables.read_panel(spark, data_dir)), i.sites, settings=i.s)


def person_devices(spark, data_dir):
    """Panel devices with the person who carries them."""
    return people.person_devices(tables.read_panel(spark, data_dir))


# ---------------------------------------------------------------- diagnostics
def coverage_share(spark, data_dir):
    return diagnostics.coverage_share(Inputs(spark, data_dir).sites)


def cross_radius_ranks(spark, data_dir):
    i = Inputs(spark, data_dir)
    return diagnostics.cross_radius_ranks(i.summary(50), i.summary(100))


def consistent_top_sites(spark, data_dir):
    return diagnostics.consistent_top_sites(Inputs(spark, data_dir).summary_main)


# ---------------------------------------------------------------- deliveries
def provider_quality_report(spark, data_dir):
    i = Inputs(spark, data_dir)
    return delivery.provider_quality_report(i.raw, i.batches, i.s)


def delivery_lateness(spark, data_dir):
    i = Inputs(spark, data_dir)
    return delivery.delivery_lateness(i.raw, i.batches, i.s)


def late_ping_quarantine(spark, data_dir):
    i = Inputs(spark, data_dir)
    return delivery.late_ping_quarantine(i.raw, i.batches, i.s)


# ---------------------------------------------------------------- calibration
def provider_triangulation(spark, data_dir):
    """Pairwise capture-recapture over providers: overlap, estimated devices and each provider's coverage."""
    i = Inputs(spark, data_dir)
    return calibration.provider_triangulation(i.raw, i.batches, i.s)


def radius_calibration(spark, data_dir):
    """Per city and candidate radius: mean reach per site against the home city's, and the chosen radius."""
    i = Inputs(spark, data_dir)
    return calibration.radius_calibration(i.final, i.sites, i.cities, settings=i.s)


def multi_provider_site_reach(spark, data_dir):
    """Reach of each site over all providers together, with an estimate of devices that none saw."""
    i = Inputs(spark, data_dir)
    return calibration.multi_provider_site_reach(i.prox, i.raw, i.batches)

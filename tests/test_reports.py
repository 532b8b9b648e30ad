"""Every report over two small sets of made-up tables, with results worked out by hand."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hand_tables import MESSY_PINGS, MESSY_SITES, PINGS, SITES, at, write_tables

from oohreach.operators import diagnostics, exposure
from oohreach.operators.exposure import PREMIUM, RECALL
from oohreach.plans import jobs

# What the quality and cleaning reports say of tables with copies, drifting positions and missing values.
MESSY = {
    "site_catalog": [
        ("s1", "Jl. Bekasi Raya", -6.2, 106.8),
        ("s2", "Two", -6.3, 106.8),
        ("s2", "Two", -6.3, 106.8),
        ("s2", "Two", -6.31, 106.8),
        ("s4", None, 0.0, 0.0),
        ("s5", "Medan", 3.5, 98.6),
        ("s6", "Paris", 48.9, 2.3),
        (None, " ", None, 106.8),
    ],
    "site_missing_values": [(1, 2, 1, 0, 0)],
    "ping_missing_values": [(1, 1, 0, 1, 1)],
    "site_exact_duplicates": [("s2", "Two", -6.3, 106.8, 2)],
    "ping_exact_duplicates": [("a", at(8), -6.2, 106.8, 2)],
    "site_key_duplicates": [("s2", 3, 2)],
    "ping_key_duplicates": [("a", at(8), 3, 2), ("b", at(9), 2, 2), ("c", at(10), 2, 2), ("e", at(10, 30), 2, 2)],
    "duplicate_drift_classes": [("large_diff", 2), ("medium_diff", 1), ("small_diff", 1)],
    "site_coordinate_status": [("missing", 1), ("outside_indonesia", 1), ("valid_but_outside_jakarta", 1), ("valid_jakarta", 4), ("zero_coordinate", 1)],
    "ping_coordinate_status": [("missing", 1), ("valid_but_outside_jakarta", 2), ("valid_jakarta", 7), ("zero_coordinate", 1)],
    "site_name_sample": [(" ",), ("Jl. Bekasi Raya",), ("Medan",), ("Paris",), ("Two",), ("Two",), ("Two",)],
    "os_distribution": [("Android", 2), ("iOS ", 1), ("iOS", 7), (None, 1)],
    "distinct_timestamps": [(None,), (at(10),), (at(10, 30),), (at(11),), (at(8),), (at(9),)],
    "date_range": [(at(8), at(11), 1)],
    "site_name_location_check": [("s1", "Jl. Bekasi Raya", "Bekasi", "valid_jakarta")],
    "dedup_exact": [
        ("a", at(8), -6.2, 106.8, "iOS"),
        ("a", at(8), -6.2004, 106.8, "iOS"),
        ("b", at(9), -6.2, 106.8, "Android"),
        ("b", at(9), -6.205, 106.8, "Android"),
        ("c", at(10), -6.2, 106.8, "iOS"),
        ("c", at(10), -6.9, 106.8, "iOS"),
        ("d", None, 0.0, 0.0, "iOS "),
        ("e", at(10, 30), -6.21, 106.8, "iOS"),
        ("e", at(10, 30), -6.9, 106.8, "iOS"),
        (None, at(11), None, 106.8, None),
    ],
    "large_drift_keys": [("c", at(10)), ("e", at(10, 30))],
    "drop_large_drift": [
        ("a", at(8), -6.2, 106.8, "iOS"),
        ("a", at(8), -6.2004, 106.8, "iOS"),
        ("b", at(9), -6.2, 106.8, "Android"),
        ("b", at(9), -6.205, 106.8, "Android"),
        ("d", None, 0.0, 0.0, "iOS "),
        (None, at(11), None, 106.8, None),
    ],
    "reconcile_pings": [("a", at(8), -6.2002, 106.8, "iOS"), ("b", at(9), -6.2025, 106.8, "Android"), ("d", None, 0.0, 0.0, "iOS "), (None, at(11), None, 106.8, None)],
    "fallback_coordinates": [(-6.9, 106.8, 2, 2)],
    "provider_quality_report": [("north", 1, 9, 1, 0, 0, 0, 0), ("south", 2, 2, 0, 1, 0, 1, 0)],
    "delivery_lateness": [(1, at(12), 9, at(8), at(11), 14400, 0), (2, at(12, day=4), 2, at(8), at(8), 273600, 1), (3, at(13, day=4), 0, None, None, None, 0)],
    "late_ping_quarantine": [("a", at(8), -6.2, 106.8, "iOS", 2, at(12, day=4), 76)],
}

# What the other reports say of six devices and four billboards.
CLEAN = {
    "fastest_transitions": [
        ("u1", at(10), at(9), 111.1951, 3600, 0.1112),
        ("u1", at(9), at(8), 0.0, 3600, 0.0),
        ("u1", at(8, day=6), at(10), 111.1951, 424800, 0.0009),
        ("u2", at(12), at(8), 1111.9508, 14400, 0.278),
        ("u5", at(20), at(19), 0.0, 3600, 0.0),
        ("u6", at(8, 5), at(8), 10007.5572, 300, 120.0907),
    ],
    "speed_anomaly_summary": [(1, 4, 6, 16.67)],
    "speed_anomalies": [("u6", at(8, 5), 120.0907)],
    "drop_speed_anomalies": [
        ("u1", at(10), -6.201, 106.8, "iOS"),
        ("u1", at(8), -6.2, 106.8, "iOS"),
        ("u1", at(9), -6.2, 106.8, "iOS"),
        ("u1", at(8, day=6), -6.2, 106.8, "iOS"),
        ("u2", at(12), -6.21, 106.8, "Android"),
        ("u2", at(8), -6.2, 106.8, "Android"),
        ("u3", at(8), -6.1994, 106.8, "Android"),
        ("u4", at(19), -6.25, 106.9, "iOS"),
        ("u5", at(19), -6.25, 106.9, "iOS"),
        ("u5", at(20), -6.25, 106.9, "iOS"),
        ("u6", at(8), -6.21, 106.8, "iOS"),
    ],
    "cleaning_audit": [(12, 11)],
    "speed_threshold_sensitivity": [(100, 1, 6), (110, 1, 6), (150, 0, 6)],
    "hourly_activity": [(10, 1, 1), (12, 1, 1), (19, 2, 2), (20, 1, 1), (8, 6, 4), (9, 1, 1)],
    "hourly_activity_by_os": [(10, "iOS", 1, 1), (12, "Android", 1, 1), (19, "iOS", 2, 2), (20, "iOS", 1, 1), (8, "Android", 2, 2), (8, "iOS", 4, 2), (9, "iOS", 1, 1)],
    "hourly_os_pivot": [(10, None, 1), (12, 1, None), (19, None, 2), (20, None, 1), (8, 2, 4), (9, None, 1)],
    "hourly_os_share": [(10, "iOS", 1.0), (12, "Android", 1.0), (19, "iOS", 1.0), (20, "iOS", 1.0), (8, "Android", 0.3333), (8, "iOS", 0.6667), (9, "iOS", 1.0)],
    "activity_peak_trough": [("lowest", 9, 1), ("peak", 8, 6)],
    "approx_hourly_unique_devices": [(10, 1, 1), (12, 1, 1), (19, 2, 2), (20, 1, 1), (8, 6, 4), (9, 1, 1)],
    "grid_density": [(-6.199, 106.8, 1, 1), (-6.2, 106.8, 4, 2), (-6.201, 106.8, 1, 1), (-6.21, 106.8, 2, 2), (-6.25, 106.9, 3, 2), (-6.3, 106.8, 1, 1)],
    "densest_cells": [(-6.199, 106.8, 1, 1), (-6.2, 106.8, 4, 2), (-6.201, 106.8, 1, 1), (-6.21, 106.8, 2, 2), (-6.25, 106.9, 3, 2), (-6.3, 106.8, 1, 1)],
    "grid_stability": [(-6.199, 106.8, 1, 1), (-6.2, 106.8, 4, 4), (-6.201, 106.8, 1, 1), (-6.21, 106.8, 2, 2), (-6.25, 106.9, 3, 3), (-6.3, 106.8, 1, None)],
    "records_per_device": [("u1", 4), ("u2", 2), ("u3", 1), ("u4", 1), ("u5", 2), ("u6", 2)],
    "record_count_distribution": [(1, 2), (2, 3), (4, 1)],
    "record_count_quantiles": [(1, 4, 2.0, 2, 4, 4)],
    "approx_record_count_quantiles": [(1, 4, 2.0, 2, 4, 4)],
    "record_count_describe": [(6, 2.0, 1.0954, 1, 1.25, 2.0, 2.0, 4, 3.5, 3.9)],
    "exposure_summary_100m": [("A", "Alpha", 5, 3, 1.67), ("B", "Beta", 1, 1, 1.0), ("C", "Gamma", 2, 2, 1.0)],
    "exposure_summary_50m": [("A", "Alpha", 4, 2, 2.0), ("B", "Beta", 1, 1, 1.0), ("C", "Gamma", 2, 2, 1.0)],
    "radius_sensitivity": [("100m", 8, 4, 3), ("50m", 7, 3, 3)],
    "top_sites_by_impressions": [("A", "Alpha", 5, 3, 1.67), ("B", "Beta", 1, 1, 1.0), ("C", "Gamma", 2, 2, 1.0)],
    "top_sites_by_reach": [("A", "Alpha", 5, 3, 1.67), ("B", "Beta", 1, 1, 1.0), ("C", "Gamma", 2, 2, 1.0)],
    "top_sites_by_frequency": [("A", "Alpha", 5, 3, 1.67), ("B", "Beta", 1, 1, 1.0), ("C", "Gamma", 2, 2, 1.0)],
    "reach_thresholds": [(2, 1)],
    "top_sites_by_reliable_frequency": [("A", "Alpha", 5, 3, 1.67), ("C", "Gamma", 2, 2, 1.0)],
    "site_quadrants": [
        ("100m", "A", "Alpha", 5, 3, 1.67, "Alpha", 2.0, 1.0, PREMIUM),
        ("100m", "B", "Beta", 1, 1, 1.0, "Beta", 2.0, 1.0, RECALL),
        ("100m", "C", "Gamma", 2, 2, 1.0, "Gamma", 2.0, 1.0, PREMIUM),
        ("50m", "A", "Alpha", 4, 2, 2.0, "Alpha", 2.0, 1.0, PREMIUM),
        ("50m", "B", "Beta", 1, 1, 1.0, "Beta", 2.0, 1.0, RECALL),
        ("50m", "C", "Gamma", 2, 2, 1.0, "Gamma", 2.0, 1.0, PREMIUM),
    ],
    "quadrant_counts": [("100m", PREMIUM, 2), ("100m", RECALL, 1), ("50m", PREMIUM, 2), ("50m", RECALL, 1)],
    "approx_site_reach": [("A", "Alpha", 5, 3), ("B", "Beta", 1, 1), ("C", "Gamma", 2, 2)],
    "daily_site_exposure": [
        ("A", "Alpha", date(2024, 1, 1), 4, 3, 1.33),
        ("A", "Alpha", date(2024, 1, 6), 1, 1, 1.0),
        ("B", "Beta", date(2024, 1, 1), 1, 1, 1.0),
        ("C", "Gamma", date(2024, 1, 1), 2, 2, 1.0),
    ],
    "weekday_weekend_exposure": [("A", "Alpha", "weekday", 4, 3, 1), ("A", "Alpha", "weekend", 1, 1, 1), ("B", "Beta", "weekday", 1, 1, 1), ("C", "Gamma", "weekday", 2, 2, 1)],
    "class_network_reach": [(PREMIUM, 2, 7, 4), (RECALL, 1, 1, 1)],
    "city_exposure_summary": [("Elsewhere", 100, 0, 0, 0, 0), ("Jakarta", 150, 4, 13, 4, 3)],
    "hourly_exposure": [(10, 1, 1), (12, 1, 1), (8, 5, 4), (9, 1, 1)],
    "exposure_peak_trough": [("lowest", 9, 1), ("peak", 8, 5)],
    "site_hourly_exposure": [("A", "Alpha", 8, 4, 3), ("A", "Alpha", 9, 1, 1), ("B", "Beta", 10, 1, 1), ("C", "Gamma", 12, 1, 1), ("C", "Gamma", 8, 1, 1)],
    "site_hourly_classified": [
        ("A", "Alpha", 8, 4, 3, PREMIUM),
        ("A", "Alpha", 9, 1, 1, PREMIUM),
        ("B", "Beta", 10, 1, 1, RECALL),
        ("C", "Gamma", 12, 1, 1, PREMIUM),
        ("C", "Gamma", 8, 1, 1, PREMIUM),
    ],
    "class_hourly_mean": [(PREMIUM, 12, 1.0), (PREMIUM, 8, 2.5), (PREMIUM, 9, 1.0), (RECALL, 10, 1.0)],
    "class_peak_hour": [(PREMIUM, 8, 2.5), (RECALL, 10, 1.0)],
    "top_gap_zones": [(-6.25, 106.9, 3, 2, 11915.1295, True), (-6.3, 106.8, 1, 1, 5559.754, True)],
    "gap_summary": [(2, 6, 33.33)],
    "gap_distance_bands": [(-6.25, 106.9, 3, 2, 11915.1295, True, "Far-field (>3000m)"), (-6.3, 106.8, 1, 1, 5559.754, True, "Far-field (>3000m)")],
    "map_layers": [
        ("billboard", -6.2, 106.8, None, None, "Alpha"),
        ("billboard", -6.201, 106.8, None, None, "Beta"),
        ("billboard", -6.21, 106.8, None, None, "Gamma"),
        ("billboard", -6.35, 106.8, None, None, "Delta"),
        ("density", -6.199, 106.8, 1, None, None),
        ("density", -6.2, 106.8, 4, None, None),
        ("density", -6.201, 106.8, 1, None, None),
        ("density", -6.21, 106.8, 2, None, None),
        ("density", -6.25, 106.9, 3, None, None),
        ("density", -6.3, 106.8, 1, None, None),
        ("gap", -6.25, 106.9, 3, 11915.1295, "Point Count: 3 | Distance to Nearest Billboard: 11915m"),
        ("gap", -6.3, 106.8, 1, 5559.754, "Point Count: 1 | Distance to Nearest Billboard: 5560m"),
    ],
    "gap_audience_ratio": [(2, 3, 0.6667)],
    "coverage_share": [(4, 0.1257, 0.02)],
    "cross_radius_ranks": [("A", "Alpha", 1, 1), ("B", "Beta", 3, 3), ("C", "Gamma", 2, 2)],
    "consistent_top_sites": [("A", "Alpha"), ("C", "Gamma")],
}


def rounded(rows):
    return sorted((tuple(round(x, 4) if isinstance(x, float) else x for x in row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("messy"), MESSY_SITES, MESSY_PINGS)


@pytest.fixture(scope="module")
def clean_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("clean"), SITES, PINGS)


@pytest.mark.parametrize("report", MESSY)
def test_quality_reports(spark, messy_dir, report):
    assert rounded(getattr(jobs, report)(spark, messy_dir).collect()) == rounded(MESSY[report])


@pytest.mark.parametrize("report", CLEAN)
def test_audience_reports(spark, clean_dir, report):
    assert rounded(getattr(jobs, report)(spark, clean_dir).collect()) == rounded(CLEAN[report])


def test_rankings_are_in_order(spark, clean_dir):
    for report in ("top_sites_by_impressions", "top_sites_by_reach"):
        assert [row.billboard_id for row in getattr(jobs, report)(spark, clean_dir).collect()] == ["A", "C", "B"]
    assert [row.grid_lat for row in jobs.densest_cells(spark, clean_dir).collect()] == [-6.2, -6.25, -6.21, -6.3, -6.201, -6.199]


def test_histograms_hold_every_value_once(spark, clean_dir):
    counts = jobs.record_count_histogram(spark, clean_dir)
    assert counts.count() == 50 and [(r.bin, r.n) for r in counts.where("n > 0").orderBy("bin").collect()] == [(1, 2), (17, 3), (50, 1)]
    speeds = jobs.speed_histogram(spark, clean_dir)
    assert speeds.count() == 40 and [(r.n, r.lower <= 120.0907 <= r.upper) for r in speeds.where("n > 0").collect()] == [(1, True)]


def test_one_class_in_one_hour(spark, clean_dir):
    # No billboard is active at 19 h, the hour that these reports show unless told otherwise.
    assert jobs.class_hour_detail(spark, clean_dir).isEmpty() and jobs.top_sites_at_hour(spark, clean_dir).isEmpty()
    assert [tuple(row) for row in jobs.class_hour_summary(spark, clean_dir).collect()] == [(0, 0, None, 0)]
    i = jobs.Inputs(spark, clean_dir)
    detail = exposure.class_hour_detail(i.classified, PREMIUM, 8)
    assert [tuple(row) for row in detail.collect()] == [("A", "Alpha", 4), ("C", "Gamma", 1)]
    assert [tuple(row) for row in exposure.class_hour_summary(i.quads_main, detail, PREMIUM).collect()] == [(2, 2, 2.5, 5)]
    assert [row.billboard_id for row in diagnostics.top_sites_at_hour(i.classified, 8).collect()] == ["A", "C"]


def test_profile_tells_required_columns(spark, clean_dir, tmp_path):
    rows = jobs.table_profile(spark, clean_dir).collect()
    assert len(rows) == 10 and {(r.table_name, r.total_rows, r.is_nullable) for r in rows} == {("pings", 12, "YES"), ("billboards", 4, "YES")}
    schema = pa.schema([pa.field("uuid", pa.string(), nullable=False), pa.field("name", pa.string())])
    for name in ("pings", "billboards"):
        pq.write_table(pa.table({"uuid": ["a"], "name": [None]}, schema=schema), tmp_path / f"{name}.parquet")
    assert {(r.column_name, r.is_nullable) for r in jobs.table_profile(spark, str(tmp_path)).collect()} == {("uuid", "NO"), ("name", "YES")}

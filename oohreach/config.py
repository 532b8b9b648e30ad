"""Tunable constants of the measurement method, gathered in one frozen object.

Other cities need other boxes, radii and limits, so every job takes a
``Settings`` and falls back to ``DEFAULT`` when none is given.
"""

from __future__ import annotations

from dataclasses import dataclass

# Mean Earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6_371_008.8


@dataclass(frozen=True)
class Box:
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class Settings:
    # Coordinate audit boxes: the country (Indonesia) and the home city (Jakarta).
    country_box: Box = Box(-11.0, 6.0, 95.0, 141.0)
    city_box: Box = Box(-6.3983, -5.32, 106.3783, 106.9717)
    # Drift classes for repeated (device, time) keys, in degrees.
    small_drift_deg: float = 0.001
    max_drift_deg: float = 0.01
    # Speed filter.
    max_speed_kmh: float = 110.0
    speed_thresholds_kmh: tuple[int, ...] = (100, 110, 150)
    # Exposure radii in metres; the last one is the main radius.
    radii_m: tuple[int, ...] = (50, 100)
    # Reporting grid.
    grid_decimals: int = 3
    # Opportunity gap threshold in metres and distance band edges.
    gap_m: float = 500.0
    near_field_max_m: float = 1500.0
    mid_range_max_m: float = 3000.0
    # Coverage share.
    city_area_km2: float = 662.0
    # Satellite towns whose names appear in site addresses.
    place_names: tuple[str, ...] = ("Bekasi", "Tangerang", "Depok", "Bogor")
    # Device OS values of the wide hourly table.
    os_values: tuple[str, ...] = ("Android", "iOS")
    # Lateness: a row is late when fixed this long before its delivery.
    late_after_hours: int = 24
    # Streaming: an hourly window closes this long after it ends.
    window_close_hours: int = 48
    # Scale controls. A device with more rows than this is split into time
    # slices so that no single task holds a whole hot device.
    rows_per_device_slice: int = 2_000_000
    # Largest number of rows any side may have to be broadcast: about 100 MB of sites with long names.
    max_broadcast_rows: int = 200_000


DEFAULT = Settings()

"""Column lists and schemas shared by every stage.

The report archive delivers 32 text fields per report. Cleaning keeps 21 of them
under new names, staging adds calendar fields and metric units (33 columns),
feature building adds the fog label and series features (60 columns), and the
training table holds one row per station and local evening (29 columns).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 report fields, in the order the archive writes them.
RAW_COLUMNS = [
    "station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct", "sknt", "p01i",
    "alti", "mslp", "vsby", "gust", "skyc1", "skyc2", "skyc3", "skyc4", "skyl1", "skyl2",
    "skyl3", "skyl4", "wxcodes", "ice_accretion_1hr", "ice_accretion_3hr",
    "ice_accretion_6hr", "peak_wind_gust", "peak_wind_drct", "peak_wind_time", "feel",
    "metar", "snowdepth",
]

# Fields dropped on cleaning: a fourth sky layer, ice, snow, peak wind, sea-level
# pressure and the coded report text.
DROPPED_COLUMNS = [
    "skyc4", "skyl4", "ice_accretion_1hr", "ice_accretion_3hr", "ice_accretion_6hr",
    "metar", "snowdepth", "peak_wind_gust", "peak_wind_drct", "peak_wind_time", "mslp",
]

# Raw field name -> clean column name, in clean column order.
RENAMES = [
    ("station", "station_id"),
    ("valid", "timestamp"),
    ("lon", "longitude"),
    ("lat", "latitude"),
    ("tmpf", "temp_f"),
    ("dwpf", "dewpoint_f"),
    ("relh", "humidity_percent"),
    ("drct", "wind_direction_deg"),
    ("sknt", "wind_speed_kt"),
    ("p01i", "precip_1hr_in"),
    ("alti", "altimeter_inhg"),
    ("vsby", "visibility_miles"),
    ("gust", "wind_gust_kt"),
    ("skyc1", "sky_cover_1"),
    ("skyc2", "sky_cover_2"),
    ("skyc3", "sky_cover_3"),
    ("skyl1", "sky_altitude_1_ft"),
    ("skyl2", "sky_altitude_2_ft"),
    ("skyl3", "sky_altitude_3_ft"),
    ("wxcodes", "weather_codes"),
    ("feel", "feels_like_f"),
]
RAW_TO_CLEAN = dict(RENAMES)

CLEAN_STRING_COLUMNS = ["station_id", "sky_cover_1", "sky_cover_2", "sky_cover_3", "weather_codes"]
CLEAN_COLUMNS = [clean for _, clean in RENAMES]
CLEAN_NUMERIC_COLUMNS = [
    c for c in CLEAN_COLUMNS if c not in CLEAN_STRING_COLUMNS and c != "timestamp"
]
# Raw names of the 15 numeric fields kept by cleaning.
RAW_NUMERIC_COLUMNS = [raw for raw, clean in RENAMES if clean in CLEAN_NUMERIC_COLUMNS]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.StringType()
            if c in CLEAN_STRING_COLUMNS
            else T.TimestampType()
            if c == "timestamp"
            else T.DoubleType(),
        )
        for c in CLEAN_COLUMNS
    ]
)

ALTITUDE_COLUMNS = ["sky_altitude_1_ft", "sky_altitude_2_ft", "sky_altitude_3_ft"]

# Clean columns carried into staging (everything except feels_like_f).
STAGED_BASE_COLUMNS = [c for c in CLEAN_COLUMNS if c != "feels_like_f"]
STAGED_ADDED_COLUMNS = [
    "timestamp_dt", "date", "hour_of_day", "day_of_week", "timestamp_local", "local_date",
    "local_hour_of_day", "local_day_of_week", "wind_speed_mps", "wind_gust_mps", "temp_c",
    "dewpoint_c", "visibility_km",
]
STAGED_COLUMNS = STAGED_BASE_COLUMNS + STAGED_ADDED_COLUMNS

# Series features: (output name, source column, row offset). Names say "hr" but the
# offsets count reports, not hours.
LAG_SPECS = [
    ("temp_c_lag_1hr", "temp_c", 1),
    ("dewpoint_c_lag_1hr", "dewpoint_c", 1),
    ("humidity_lag_1hr", "humidity_percent", 1),
    ("wind_speed_lag_1hr", "wind_speed_mps", 1),
    ("visibility_lag_1hr", "visibility_km", 1),
    ("temp_c_lag_2hr", "temp_c", 2),
    ("temp_c_lag_3hr", "temp_c", 3),
    ("temp_c_lag_12hr", "temp_c", 12),
    ("temp_c_lag_24hr", "temp_c", 24),
    ("humidity_lag_2hr", "humidity_percent", 2),
    ("humidity_lag_3hr", "humidity_percent", 3),
    ("humidity_lag_12hr", "humidity_percent", 12),
    ("humidity_lag_24hr", "humidity_percent", 24),
    ("visibility_lag_2hr", "visibility_km", 2),
    ("visibility_lag_3hr", "visibility_km", 3),
    ("visibility_lag_12hr", "visibility_km", 12),
    ("visibility_lag_24hr", "visibility_km", 24),
]
MAX_LAG = max(n for _, _, n in LAG_SPECS)

DELTA_SPECS = [
    ("temp_delta_1hr", "temp_c", "temp_c_lag_1hr"),
    ("humidity_delta_1hr", "humidity_percent", "humidity_lag_1hr"),
    ("visibility_delta_1hr", "visibility_km", "visibility_lag_1hr"),
]
ROLLING_SPECS = [
    ("temp_avg_3hr", "temp_c"),
    ("humidity_avg_3hr", "humidity_percent"),
    ("visibility_avg_3hr", "visibility_km"),
]
ROLLING_ROWS = 3

FEATURE_COLUMNS = (
    STAGED_COLUMNS
    + ["is_foggy"]
    + [name for name, _, _ in LAG_SPECS]
    + [name for name, _, _ in DELTA_SPECS]
    + [name for name, _ in ROLLING_SPECS]
    + ["is_night", "month", "season"]
)

# The 24 model inputs, in the fixed order used for training and scoring.
MODEL_FEATURES = [
    "temp_c", "dewpoint_c", "humidity_percent", "wind_speed_mps", "wind_direction_deg",
    "visibility_km", "altimeter_inhg", "precip_1hr_in", "temp_c_lag_1hr",
    "humidity_lag_1hr", "visibility_lag_1hr", "temp_delta_1hr", "humidity_delta_1hr",
    "visibility_delta_1hr", "temp_avg_3hr", "humidity_avg_3hr", "visibility_avg_3hr",
    "is_night", "month", "temp_c_7pm_yesterday", "dewpoint_c_7pm_yesterday",
    "humidity_7pm_yesterday", "visibility_7pm_yesterday", "is_foggy_at_7pm_yesterday",
]

# Columns copied from the evening's feature row into the training table.
EVENING_FEATURE_COLUMNS = MODEL_FEATURES[:18]
YESTERDAY_SPECS = [
    ("temp_c_7pm_yesterday", "temp_c"),
    ("dewpoint_c_7pm_yesterday", "dewpoint_c"),
    ("humidity_7pm_yesterday", "humidity_percent"),
    ("visibility_7pm_yesterday", "visibility_km"),
    ("is_foggy_at_7pm_yesterday", "is_foggy_at_7pm"),
]

TRAINING_COLUMNS = (
    ["local_date", "station_id"]
    + EVENING_FEATURE_COLUMNS
    + ["season", "month", "is_foggy_at_7pm", "fog_fraction"]
    + [name for name, _ in YESTERDAY_SPECS]
)
TRAINING_KEYS = ["local_date", "station_id"]
LABEL_COLUMN = "is_foggy_at_7pm"

"""Reference SQL (DuckDB dialect) for the report jobs, used to test them.

Approximate quantiles have no single right answer, so those jobs have no entry
here; their tests check the rank bound instead.
"""

from __future__ import annotations

from brume.plans.pipeline_sql import (
    CLEAN_SELECT,
    PIPELINE_CTES,
    TRAINING_COLUMNS_SQL,
)

_RAW = (
    "station, valid, lon, lat, tmpf, dwpf, relh, drct, sknt, p01i, alti, mslp, vsby, gust, "
    "skyc1, skyc2, skyc3, skyc4, skyl1, skyl2, skyl3, skyl4, wxcodes, ice_accretion_1hr, "
    "ice_accretion_3hr, ice_accretion_6hr, peak_wind_gust, peak_wind_drct, peak_wind_time, "
    "feel, metar, snowdepth"
)
_RAW_NUMERIC = "lon lat tmpf dwpf relh drct sknt p01i alti vsby gust skyl1 skyl2 skyl3 feel".split()
_CLEAN_NUMERIC = (
    "longitude latitude temp_f dewpoint_f humidity_percent wind_direction_deg wind_speed_kt "
    "precip_1hr_in altimeter_inhg visibility_miles wind_gust_kt sky_altitude_1_ft "
    "sky_altitude_2_ft sky_altitude_3_ft feels_like_f"
).split()
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CLEAN_CTE = f"WITH clean AS ({CLEAN_SELECT}) "

NUMERIC_PARSE_FAILURES_SQL = (
    "SELECT station, valid, column_name, text, CAST(count(*) AS BIGINT) AS occurrences FROM ("
    + " UNION ALL ".join(
        f"SELECT station, valid, '{c}' AS column_name, {c} AS text FROM raw_reports "
        f"WHERE {c} IS NOT NULL AND {c} <> 'M' AND NOT (regexp_full_match({c}, '{_DECIMAL}') "
        f"AND coalesce(isfinite(TRY_CAST({c} AS DOUBLE)), FALSE))"
        for c in _RAW_NUMERIC
    )
    + ") GROUP BY station, valid, column_name, text"
)

DROP_DUPLICATE_REPORTS_SQL = f"SELECT DISTINCT {_RAW} FROM raw_reports"

CONFLICTING_REPORTS_SQL = f"""
SELECT station, valid, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
  coalesce(bool_or(contains(metar, ' COR ')), FALSE) AS corrected
FROM (SELECT {_RAW}, count(*) AS copies FROM raw_reports GROUP BY ALL)
GROUP BY station, valid HAVING count(*) >= 2
"""

EMPTY_RAW_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position FROM raw_reports "
    f"HAVING count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'M') = 0"
    for i, c in enumerate(_RAW.split(", "))
)

CHECK_NOT_NULL_REPORTS_SQL = _CLEAN_CTE + (
    "SELECT 'timestamp' AS column_name, CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) "
    "AS violations FROM clean UNION ALL SELECT 'temp_f', "
    "CAST(count(*) FILTER (WHERE temp_f IS NULL) AS BIGINT) FROM clean"
)

PROFILE_OBSERVATIONS_SQL = _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) "
    f"AS non_null, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM clean"
    for c in _CLEAN_NUMERIC
)

WEATHER_CODE_COUNTS_SQL = _CLEAN_CTE + (
    "SELECT weather_codes, CAST(count(*) AS BIGINT) AS reports FROM clean GROUP BY weather_codes"
)

_CLEAN_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in (
        "station_id timestamp longitude latitude temp_f dewpoint_f humidity_percent "
        "wind_direction_deg wind_speed_kt precip_1hr_in altimeter_inhg visibility_miles "
        "wind_gust_kt sky_cover_1 sky_cover_2 sky_cover_3 sky_altitude_1_ft sky_altitude_2_ft "
        "sky_altitude_3_ft weather_codes feels_like_f"
    ).split()
)
PREVIEW_REPORTS_SQL = _CLEAN_CTE + (
    f"SELECT CAST(row_number() OVER (ORDER BY {_CLEAN_ORDER}) AS INTEGER) AS rank, * "
    f"FROM clean ORDER BY {_CLEAN_ORDER} LIMIT 100"
)

# Exact repeats collapse into versions with their copy counts; shares weight each version.
DATA_QUALITY_BY_STATION_MONTH_SQL = f"""
WITH versions AS (SELECT {_RAW}, count(*) AS copies FROM raw_reports GROUP BY ALL),
clean_v AS ({CLEAN_SELECT.replace(chr(10) + "FROM raw_reports", ", copies" + chr(10) + "FROM versions")})
SELECT station_id, date_trunc('month', timestamp)::DATE AS month_start,
  CAST(sum(copies) AS BIGINT) AS reports,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
  sum(CASE WHEN temp_f IS NULL THEN copies ELSE 0 END) / sum(copies) AS missing_temp,
  sum(CASE WHEN humidity_percent IS NULL THEN copies ELSE 0 END) / sum(copies) AS missing_humidity,
  sum(CASE WHEN visibility_miles IS NULL THEN copies ELSE 0 END) / sum(copies) AS missing_visibility,
  sum(CASE WHEN sky_cover_1 IS NULL THEN copies ELSE 0 END) / sum(copies) AS missing_sky
FROM clean_v GROUP BY ALL
"""

STATION_INVENTORY_SQL = _CLEAN_CTE + """
SELECT s.station_id, s.station_name, s.network, CAST(coalesce(c.reports, 0) AS BIGINT) AS reports,
  c.first_report, c.last_report
FROM stations s LEFT JOIN (
  SELECT station_id, count(*) AS reports, min(timestamp) AS first_report, max(timestamp) AS last_report
  FROM clean GROUP BY station_id
) c USING (station_id)
"""

_PAIRS = _CLEAN_CTE + """,
times AS (SELECT DISTINCT station_id, timestamp FROM clean WHERE timestamp IS NOT NULL),
pairs AS (
  SELECT station_id, timestamp, lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS previous
  FROM times
)
"""

REPORT_GAPS_SQL = _PAIRS + """
SELECT station_id, previous AS gap_start, timestamp AS gap_end,
  (epoch_us(timestamp) - epoch_us(previous)) / 3600000000.0 AS gap_hours
FROM pairs WHERE previous IS NOT NULL
  AND (epoch_us(timestamp) - epoch_us(previous)) / 3600000000.0 >= 6
"""

LATEST_REPORT_PER_STATION_SQL = _CLEAN_CTE + f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {', '.join(
      f'{c} DESC NULLS LAST' for c in (
          'timestamp longitude latitude temp_f dewpoint_f humidity_percent wind_direction_deg '
          'wind_speed_kt precip_1hr_in altimeter_inhg visibility_miles wind_gust_kt sky_cover_1 '
          'sky_cover_2 sky_cover_3 sky_altitude_1_ft sky_altitude_2_ft sky_altitude_3_ft '
          'weather_codes feels_like_f').split())}) AS rn
  FROM clean
) WHERE rn = 1
"""

DAILY_STATION_SUMMARY_SQL = PIPELINE_CTES + """
SELECT station_id, local_date, CAST(count(*) AS BIGINT) AS reports, min(temp_c) AS min_temp_c,
  max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c, avg(humidity_percent) AS mean_humidity,
  min(visibility_km) AS min_visibility_km, CAST(count(is_foggy) AS BIGINT) AS labelled,
  CAST(sum(CASE WHEN is_foggy THEN 1 ELSE 0 END) AS BIGINT) AS foggy
FROM features GROUP BY station_id, local_date
"""

FOG_CLIMATOLOGY_BY_HOUR_SQL = PIPELINE_CTES + """
SELECT station_id, month, local_hour_of_day, CAST(count(*) AS BIGINT) AS labelled,
  CAST(sum(CASE WHEN is_foggy THEN 1 ELSE 0 END) AS BIGINT) AS foggy,
  sum(CASE WHEN is_foggy THEN 1 ELSE 0 END) / count(*) AS fog_share
FROM features WHERE is_foggy IS NOT NULL GROUP BY ALL
"""

_SEASON = """CASE WHEN month(local_date) IN (12, 1, 2) THEN 'winter'
  WHEN month(local_date) IN (3, 4, 5) THEN 'spring'
  WHEN month(local_date) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END"""

SEASON_FOG_RATES_SQL = PIPELINE_CTES + f"""
SELECT station_id, {_SEASON} AS season, CAST(count(*) AS BIGINT) AS evenings,
  CAST(sum(CASE WHEN fog_fraction >= 0.7 THEN 1 ELSE 0 END) AS BIGINT) AS foggy_evenings,
  sum(CASE WHEN fog_fraction >= 0.7 THEN 1 ELSE 0 END) / count(*) AS rate
FROM labels WHERE fog_fraction IS NOT NULL GROUP BY ALL
"""

FOG_EPISODES_SQL = PIPELINE_CTES + f""",
marked AS (
  SELECT station_id, timestamp_dt, is_foggy, series_row,
    is_foggy AND NOT coalesce(lag(is_foggy) OVER (PARTITION BY station_id ORDER BY series_row), FALSE) AS start
  FROM features
),
numbered AS (
  SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END) OVER (
    PARTITION BY station_id ORDER BY series_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM marked
)
SELECT station_id, min(timestamp_dt) AS start_time, max(timestamp_dt) AS end_time,
  CAST(count(*) AS BIGINT) AS reports,
  (epoch_us(max(timestamp_dt)) - epoch_us(min(timestamp_dt))) / 60000000.0 AS duration_minutes
FROM numbered WHERE is_foggy GROUP BY station_id, episode
"""

FOG_RATE_BY_DEWPOINT_SPREAD_SQL = PIPELINE_CTES + """
SELECT CAST(floor(temp_c - dewpoint_c) AS BIGINT) AS spread_bin, CAST(count(*) AS BIGINT) AS reports,
  CAST(sum(CASE WHEN is_foggy THEN 1 ELSE 0 END) AS BIGINT) AS foggy,
  sum(CASE WHEN is_foggy THEN 1 ELSE 0 END) / count(*) AS fog_share
FROM features
WHERE is_foggy IS NOT NULL AND temp_c IS NOT NULL AND dewpoint_c IS NOT NULL
GROUP BY ALL
"""

_COMPLETE = " AND ".join(f"{c.strip()} IS NOT NULL" for c in TRAINING_COLUMNS_SQL.split(","))

STATION_EVENING_COVERAGE_SQL = PIPELINE_CTES + f"""
SELECT l.station_id, l.evenings, l.labelled,
  CAST(coalesce(t.with_features, 0) AS BIGINT) AS with_features,
  CAST(coalesce(t.with_label, 0) AS BIGINT) AS with_label,
  CAST(coalesce(t.complete, 0) AS BIGINT) AS complete
FROM (SELECT station_id, CAST(count(*) AS BIGINT) AS evenings,
        CAST(count(fog_fraction) AS BIGINT) AS labelled FROM labels GROUP BY station_id) l
LEFT JOIN (SELECT station_id, count(*) AS with_features, count(is_foggy_at_7pm) AS with_label,
        sum(CASE WHEN {_COMPLETE} THEN 1 ELSE 0 END) AS complete
      FROM training GROUP BY station_id) t USING (station_id)
"""

TRAINING_LABEL_BALANCE_SQL = PIPELINE_CTES + f"""
SELECT station_id, season,
  CAST(sum(CASE WHEN is_foggy_at_7pm THEN 1 ELSE 0 END) AS BIGINT) AS foggy,
  CAST(sum(CASE WHEN NOT is_foggy_at_7pm THEN 1 ELSE 0 END) AS BIGINT) AS clear,
  CAST(sum(CASE WHEN {_COMPLETE} THEN 1 ELSE 0 END) AS BIGINT) AS complete
FROM training WHERE is_foggy_at_7pm IS NOT NULL GROUP BY ALL
"""

EVENING_LABEL_TRANSITIONS_SQL = PIPELINE_CTES + """
SELECT station_id, is_foggy_at_7pm_yesterday AS yesterday_foggy, is_foggy_at_7pm AS today_foggy,
  CAST(count(*) AS BIGINT) AS evenings
FROM training WHERE is_foggy_at_7pm IS NOT NULL AND is_foggy_at_7pm_yesterday IS NOT NULL
GROUP BY ALL
"""

PERSISTENCE_BASELINE_METRICS_SQL = PIPELINE_CTES + """,
pairs AS (
  SELECT season, is_foggy_at_7pm_yesterday AS p, is_foggy_at_7pm AS a FROM training
  WHERE is_foggy_at_7pm IS NOT NULL AND is_foggy_at_7pm_yesterday IS NOT NULL
),
grouped AS (
  SELECT season, count(*) AS n, sum(CASE WHEN p = a THEN 1 ELSE 0 END) AS hits,
    sum(CASE WHEN p AND a THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN p AND NOT a THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN NOT p AND a THEN 1 ELSE 0 END) AS fn
  FROM pairs GROUP BY season
  UNION ALL
  SELECT 'all', count(*), sum(CASE WHEN p = a THEN 1 ELSE 0 END), sum(CASE WHEN p AND a THEN 1 ELSE 0 END),
    sum(CASE WHEN p AND NOT a THEN 1 ELSE 0 END), sum(CASE WHEN NOT p AND a THEN 1 ELSE 0 END)
  FROM pairs HAVING count(*) > 0
)
SELECT season, CAST(n AS BIGINT) AS n, hits / n AS accuracy,
  coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS recall
FROM grouped
"""

ROW_FUNNEL_SQL = PIPELINE_CTES + f"""
SELECT CAST(count(is_foggy_at_7pm) AS BIGINT) AS rows_loaded, CAST(29 AS BIGINT) AS columns_loaded,
  CAST(sum(CASE WHEN {_COMPLETE} THEN 1 ELSE 0 END) AS BIGINT) AS rows_complete
FROM training
"""


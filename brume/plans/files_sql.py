"""Reference SQL (DuckDB dialect) for the report-file, stage and stream jobs."""

from __future__ import annotations

from brume.plans.pipeline_sql import (
    PIPELINE_CTES,
    clean_select,
)

_RAW = (
    "station valid lon lat tmpf dwpf relh drct sknt p01i alti mslp vsby gust skyc1 skyc2 skyc3 "
    "skyc4 skyl1 skyl2 skyl3 skyl4 wxcodes ice_accretion_1hr ice_accretion_3hr ice_accretion_6hr "
    "peak_wind_gust peak_wind_drct peak_wind_time feel metar snowdepth"
).split()
_CLEAN = (
    "station_id timestamp longitude latitude temp_f dewpoint_f humidity_percent wind_direction_deg "
    "wind_speed_kt precip_1hr_in altimeter_inhg visibility_miles wind_gust_kt sky_cover_1 "
    "sky_cover_2 sky_cover_3 sky_altitude_1_ft sky_altitude_2_ft sky_altitude_3_ft weather_codes "
    "feels_like_f"
).split()

REQUEST_MANIFEST_SQL = """
SELECT station_id,
  'https://archive.example/asos.py?data=all&tz=Etc/UTC&format=comma&latlon=yes&'
  || 'year1=2023&month1=08&day1=01&year2=2024&month2=09&day2=01&&station=' || station_id AS uri,
  station_id || '_202308010000_202409010000.csv' AS file_name
FROM stations
"""

_PARSED_CTE = "parsed AS (\n  WITH f AS (\n    SELECT fetch_id, file_name, fetched_at, string_split(body, chr(10)) AS lines\n" \
    "    FROM report_files WHERE length(body) > 0\n  ),\n  h AS (\n" \
    "    SELECT *, string_split(lines[6], ',') AS header,\n" \
    "      list_filter(lines[7:], lambda x: x <> '') AS reps FROM f\n  ),\n  r AS (\n" \
    "    SELECT fetch_id, file_name, fetched_at, header, unnest(reps) AS line,\n" \
    "      generate_subscripts(reps, 1) AS line_no FROM h\n  )\n" \
    "  SELECT fetch_id, file_name, fetched_at, CAST(line_no AS BIGINT) AS line_no,\n    " + ",\n    ".join(
        f"nullif(string_split(line, ',')[list_position(header, '{c}')], '') AS {c}" for c in _RAW
    ) + "\n  FROM r\n)"

PARSE_REPORT_FILES_SQL = f"WITH {_PARSED_CTE} SELECT * FROM parsed"

LAND_REPORT_FILES_SQL = """
SELECT file_name, station_id, fetch_id,
  'station_id=' || station_id || '/period=' || strftime(period_start, '%Y%m%d') || '/' || file_name AS path,
  CAST(strlen(body) AS BIGINT) AS bytes
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM report_files WHERE length(body) > 0
) WHERE rn = 1
"""

PENDING_DOWNLOADS_SQL = """
SELECT s.station_id, s.station_id || '_202408180000_202409010000.csv' AS file_name,
  CAST(coalesce(f.failed, 0) AS BIGINT) AS failed_fetches,
  CAST(coalesce(f.att, 0) AS BIGINT) AS failed_attempts,
  f.last_failed AS last_fetched_at
FROM stations s LEFT JOIN (
  SELECT station_id, count(*) FILTER (WHERE length(body) > 0) AS landed,
    count(*) FILTER (WHERE length(body) = 0) AS failed,
    sum(CASE WHEN length(body) = 0 THEN attempts ELSE 0 END) AS att,
    max(CASE WHEN length(body) = 0 THEN fetched_at END) AS last_failed
  FROM report_files
  WHERE period_start = TIMESTAMPTZ '2024-08-18 00:00:00+00'
    AND period_end = TIMESTAMPTZ '2024-09-01 00:00:00+00'
  GROUP BY station_id
) f USING (station_id)
WHERE coalesce(f.landed, 0) = 0
"""

_RAW_TEXT = "concat_ws(',', " + ", ".join(f"coalesce({c}, '')" for c in _RAW) + ")"
_CLEAN_LIST = ", ".join(_CLEAN)

_MERGED_CTES = f"""
WITH {_PARSED_CTE},
candidates AS (
  {clean_select("raw_reports", f", 0 AS p, CAST(NULL AS TIMESTAMPTZ) AS fa, CAST(NULL AS BIGINT) AS fid, CAST(NULL AS BIGINT) AS ln, metar AS mt, {_RAW_TEXT} AS rt")}
  UNION ALL
  {clean_select("parsed", ", 1 AS p, fetched_at AS fa, fetch_id AS fid, line_no AS ln, CAST(NULL AS VARCHAR) AS mt, CAST(NULL AS VARCHAR) AS rt")}
),
merged AS (
  SELECT {_CLEAN_LIST}, CASE WHEN p = 1 THEN 'file' ELSE 'bulk' END AS source, fid AS fetch_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, timestamp
      ORDER BY p DESC, fa DESC NULLS LAST, fid DESC NULLS LAST, ln DESC NULLS LAST,
               mt DESC NULLS LAST, rt DESC NULLS LAST) AS rn
    FROM candidates
  ) WHERE rn = 1
)
"""

MERGE_REPORT_FILES_SQL = _MERGED_CTES + " SELECT * FROM merged"

FOG_ONSET_ALERTS_SQL = PIPELINE_CTES + """
SELECT station_id, timestamp_dt AS onset_time, prev_ts AS previous_time, visibility_km FROM (
  SELECT *, lag(is_foggy) OVER w AS prev_f, lag(timestamp_dt) OVER w AS prev_ts
  FROM features WINDOW w AS (PARTITION BY station_id ORDER BY series_row)
) WHERE is_foggy AND NOT coalesce(prev_f, FALSE)
"""

DEDUPE_REQUEST_STREAM_SQL = """
SELECT request_id, sent_at, received_at, client, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY received_at NULLS FIRST, sent_at NULLS FIRST, client NULLS FIRST, payload NULLS FIRST) AS rn
  FROM fog_requests
) WHERE rn = 1
"""

RUN_TRANSFORM_STAGES_SQL = PIPELINE_CTES + """
SELECT 'staged_observations' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM staged) AS row_count,
  CAST(33 AS BIGINT) AS column_count
UNION ALL SELECT 'fog_features', (SELECT CAST(count(*) AS BIGINT) FROM features), CAST(60 AS BIGINT)
UNION ALL SELECT 'fog_training', (SELECT CAST(count(*) AS BIGINT) FROM training), CAST(29 AS BIGINT)
"""

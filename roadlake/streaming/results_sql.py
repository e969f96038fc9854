"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from roadlake.plans.corrections_sql import CORRECTED_TRAFFIC
from roadlake.plans.silver_sql import (
    FILTERED_LEGACY_WEATHER,
    FILTERED_WEATHER,
    impute_weather_sql,
    deduplicate_sql,
)
from roadlake.plans.sql_parts import (
    IN_LONDON,
    PAYLOAD_COLUMNS,
    clip,
    present,
    respell,
    time,
    union,
)
from roadlake.plans.uploads_sql import current_lines_sql

_VALID_TRAFFIC = f"""
    SELECT row_seq, {time()} AS t, ifnull(nullif({respell("area")}, ''), 'Unknown') AS area,
        {clip("vehicle_count", 0, 10000)} AS vehicle_count,
        {present("avg_speed_kmh")} AS sent_speed,
        {clip(present("avg_speed_kmh"), 3, 120)} AS avg_speed_kmh,
        {clip("accident_count", 0, 20)} AS accident_count,
        nullif(congestion_level, '') AS congestion_level
    FROM raw_traffic WHERE traffic_id <> -1 AND t IS NOT NULL AND {IN_LONDON}
"""

UPLOADED_WEATHER_LINES = current_lines_sql("weather")

DISTINCT_TRAFFIC = deduplicate_sql("raw_traffic", PAYLOAD_COLUMNS["traffic"])

WEATHER_WITH_LEGACY_MEDIANS = impute_weather_sql(
    FILTERED_WEATHER, fills_from=FILTERED_LEGACY_WEATHER
)

HOURLY_TRAFFIC = f"""
    SELECT date_trunc('hour', t) AS hour_start,
        if(area IN ('Camden', 'Chelsea', 'Islington', 'Southwark', 'Kensington'), area, 'Unknown')
            AS area,
        count(*) AS readings, ifnull(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
        ifnull(sum(accident_count), 0)::BIGINT AS total_accidents, avg(avg_speed_kmh) AS avg_speed
    FROM ({_VALID_TRAFFIC}) GROUP BY 1, 2
"""

LATEST_AREA_STATE = f"""
    SELECT area, count(*) OVER (PARTITION BY area) AS readings, row_seq, t AS date_time,
        vehicle_count, avg_speed_kmh, congestion_level
    FROM ({_VALID_TRAFFIC})
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY t DESC, row_seq DESC) = 1
"""

SLOWDOWN_INCIDENTS = f"""
    SELECT area, min(t) AS first_time, max(t) AS last_time, count(*) AS readings,
        min(sent_speed) AS min_speed
    FROM (
        SELECT *, count(*) FILTER (t > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY area ORDER BY t) AS incident
        FROM (
            SELECT *, lag(t) OVER (PARTITION BY area ORDER BY t) AS previous
            FROM ({_VALID_TRAFFIC}) WHERE sent_speed >= 0 AND sent_speed < 15
        )
    )
    GROUP BY area, incident
"""

DISTINCT_AND_CORRECTED_TRAFFIC = union(
    f"SELECT 'deduplicated' AS table_name, * FROM ({DISTINCT_TRAFFIC})",
    f"SELECT 'corrected', * FROM ({CORRECTED_TRAFFIC})",
)

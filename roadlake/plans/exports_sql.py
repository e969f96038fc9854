"""DuckDB SQL reference queries for the export jobs' default reports."""

from roadlake.plans.combined_sql import with_hour_start
from roadlake.plans.exports import ACCIDENTS_BY_ROAD
from roadlake.plans.silver_sql import CLEAN_TRAFFIC, CLEAN_WEATHER

EXPORTED_ACCIDENTS_BY_ROAD = ACCIDENTS_BY_ROAD.format(traffic=f"({CLEAN_TRAFFIC})")

READINGS_BY_ROAD_AND_WEATHER = f"""
    SELECT date_trunc('month', date_time)::DATE AS month,
        ifnull(road_condition, 'Unknown') AS road_condition,
        ifnull(weather_condition, 'Unknown') AS weather_condition, count(*) AS readings,
        sum(accident_count)::BIGINT AS total_accidents, avg(avg_speed_kmh) AS avg_speed
    FROM ({with_hour_start(CLEAN_TRAFFIC)})
    LEFT JOIN (
        SELECT DISTINCT city, hour_start, weather_condition FROM ({with_hour_start(CLEAN_WEATHER)})
    ) USING (city, hour_start)
    GROUP BY 1, 2, 3
"""

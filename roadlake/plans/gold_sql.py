"""DuckDB SQL reference queries for the gold summaries."""

from roadlake.plans.silver_sql import (
    CLEAN_TRAFFIC,
    CLEAN_WEATHER,
    impute_weather_sql,
    filter_weather_sql,
)
from roadlake.plans.sql_parts import mode_sql, round_sql


def build_seasonal_report(weather_query: str) -> str:
    """Build the seasonal report SQL from a query that returns clean weather."""
    return f"""
        SELECT city, season, count(*) AS records_count,
            {round_sql("avg(temperature_c)")} AS avg_temperature,
            {round_sql("ifnull(sum(humidity), 0) / count(*)")} AS avg_humidity,
            {round_sql("ifnull(sum(rain_mm), 0)")} AS total_rainfall,
            {mode_sql("weather_condition")} AS most_common_condition
        FROM ({weather_query}) GROUP BY city, season
    """


WEATHER_SUMMARY = build_seasonal_report(CLEAN_WEATHER)

WEATHER_SUMMARY_BY_CITY = build_seasonal_report(
    impute_weather_sql(filter_weather_sql(all_cities=True))
)

TRAFFIC_SUMMARY = f"""
    SELECT area, ifnull(road_condition, 'Unknown') AS road_condition, count(*) AS records_count,
        ifnull(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
        {round_sql("ifnull(sum(avg_speed_kmh), 0) / count(*)")} AS avg_speed,
        ifnull(sum(accident_count), 0)::BIGINT AS total_accidents,
        {round_sql("ifnull(sum(visibility_m), 0) / count(*)")} AS avg_visibility
    FROM ({CLEAN_TRAFFIC}) GROUP BY 1, 2
"""

TRAFFIC_SUBTOTALS = f"""
    SELECT ifnull(a, '(all)') AS area, ifnull(r, '(all)') AS road_condition,
        ifnull(m, '(all)') AS month, count(*) AS records_count,
        count(DISTINCT traffic_id) AS distinct_ids,
        ifnull(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
        ifnull(sum(accident_count), 0)::BIGINT AS total_accidents,
        ifnull(sum(avg_speed_kmh), 0) / count(*) AS avg_speed
    FROM (
        SELECT *, area AS a, ifnull(road_condition, 'Unknown') AS r,
            strftime(date_time, '%Y-%m') AS m
        FROM ({CLEAN_TRAFFIC})
    )
    GROUP BY CUBE (a, r, m) HAVING count(*) > 0
"""

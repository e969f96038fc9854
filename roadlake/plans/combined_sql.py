"""DuckDB SQL equivalent of the combined report, joining readings without pre-aggregation."""

from roadlake.plans.silver_sql import CLEAN_TRAFFIC, CLEAN_WEATHER
from roadlake.plans.sql_parts import query, round_sql


def with_hour_start(readings_sql: str) -> str:
    """Wrap a query to add ``hour_start``, the reading's timestamp truncated to the hour."""
    return (
        f"SELECT *, date_trunc('hour', date_time) AS hour_start FROM ({readings_sql})"
    )


def combined_report_sql(traffic_sql: str) -> str:
    """Build the report SQL by joining the given clean traffic query to clean weather."""
    return query(
        f"""
        SELECT hour_start::DATE::TIMESTAMP AS analysis_day, ifnull(area, 'Unknown') AS area,
            ifnull(weather_condition, 'Unknown') AS weather_condition,
            count(DISTINCT traffic_id) AS traffic_measurements,
            count(DISTINCT weather_id) AS weather_measurements,
            {round_sql("avg(temperature_c)")} AS avg_temperature,
            {round_sql("avg(avg_speed_kmh)")} AS avg_traffic_speed,
            sum(accident_count)::BIGINT AS total_accidents,
            {round_sql("avg(vehicle_count)")} AS avg_vehicle_count
        FROM traffic LEFT JOIN weather USING (city, hour_start)
        GROUP BY 1, 2, 3
        """,
        traffic=with_hour_start(traffic_sql),
        weather=with_hour_start(CLEAN_WEATHER),
    )


COMBINED_ANALYSIS = combined_report_sql(CLEAN_TRAFFIC)

PAIRS_PER_HOUR = query(
    """
    SELECT hour_start, area, ifnull(weather_condition, 'Unknown') AS weather_condition,
        count(DISTINCT traffic.row_seq) AS traffic_rows, count(*) AS pair_count
    FROM traffic LEFT JOIN weather USING (city, hour_start)
    GROUP BY 1, 2, 3
    """,
    traffic=with_hour_start(CLEAN_TRAFFIC),
    weather=with_hour_start(CLEAN_WEATHER),
)

WEATHER_MATCH_COVERAGE = query(
    """
    SELECT day, count(*) FILTER (matches = 0) AS unmatched_rows,
        count(*) FILTER (matches = 1) AS single_rows,
        count(*) FILTER (matches > 1) AS multiple_rows,
        sum(greatest(matches, 1))::BIGINT AS pair_count,
        sum(accidents)::BIGINT AS true_accidents,
        sum(accidents * greatest(matches, 1))::BIGINT AS paired_accidents
    FROM (
        SELECT date_time::DATE AS day, ifnull(accident_count, 0) AS accidents,
            (SELECT count(*) FROM weather w WHERE w.hour_start = t.hour_start) AS matches
        FROM traffic t
    )
    GROUP BY day
    """,
    traffic=with_hour_start(CLEAN_TRAFFIC),
    weather=with_hour_start(CLEAN_WEATHER),
)

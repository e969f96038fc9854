"""DuckDB SQL equivalents of the weather time series jobs."""

from roadlake.plans.combined_sql import with_hour_start
from roadlake.plans.silver_sql import (
    CLEAN_LEGACY_WEATHER,
    CLEAN_WEATHER,
    FILTERED_WEATHER,
)
from roadlake.plans.sql_parts import mode_sql, query

DAILY_WEATHER_HISTORY = query(
    f"""
    SELECT date_time::DATE AS day, count(*) AS readings, count(is_old) AS legacy_readings,
        min(temperature_c) AS min_temperature, max(temperature_c) AS max_temperature,
        avg(temperature_c) AS avg_temperature, sum(rain_mm) AS total_rainfall,
        {mode_sql("weather_condition")} AS most_common_condition
    FROM (
        SELECT * FROM weather
        UNION ALL BY NAME
        SELECT *, true AS is_old FROM legacy ANTI JOIN weather USING (weather_id, date_time)
    )
    GROUP BY 1
    """,
    weather=CLEAN_WEATHER,
    legacy=CLEAN_LEGACY_WEATHER,
)

LOCALLY_FILLED_TEMPERATURES = f"""
    SELECT row_seq, date_time, coalesce(own, of_hour, of_day, of_table) AS temperature_c,
        CASE WHEN own IS NOT NULL THEN 'measured' WHEN of_hour IS NOT NULL THEN 'hour'
            WHEN of_day IS NOT NULL THEN 'day' WHEN of_table IS NOT NULL THEN 'table'
            ELSE 'none' END AS origin
    FROM (
        SELECT row_seq, date_time, temperature_c AS own,
            median(temperature_c) OVER (PARTITION BY hour_start) AS of_hour,
            median(temperature_c) OVER (PARTITION BY date_time::DATE) AS of_day,
            median(temperature_c) OVER () AS of_table
        FROM ({with_hour_start(FILTERED_WEATHER)})
    )
"""

HOURLY_WEATHER_SERIES = query(
    """
    SELECT * FROM measured
    UNION ALL
    SELECT a.hour_start + INTERVAL 1 HOUR * step, 0,
        (a.temperature_c * (span - step) + b.temperature_c * step) / span,
        (a.air_pressure_hpa * (span - step) + b.air_pressure_hpa * step) / span
    FROM measured a ASOF JOIN measured b ON a.hour_start < b.hour_start,
        LATERAL (SELECT date_diff('hour', a.hour_start, b.hour_start) AS span),
        range(1, 7) steps(step)
    WHERE span <= 7 AND step < span
    """,
    measured=f"""
        SELECT hour_start, count(*) AS readings, avg(temperature_c) AS temperature_c,
            avg(air_pressure_hpa) AS air_pressure_hpa
        FROM ({with_hour_start(CLEAN_WEATHER)}) GROUP BY 1
    """,
)

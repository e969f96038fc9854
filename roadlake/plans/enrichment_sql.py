"""DuckDB SQL equivalents of the weather enrichment jobs."""

from roadlake.plans.combined_sql import with_hour_start
from roadlake.plans.silver_sql import CLEAN_TRAFFIC, CLEAN_WEATHER
from roadlake.plans.sql_parts import mode_sql, query

_HOURLY_WEATHER = f"""
    SELECT city, hour_start, count(*) AS weather_rows, avg(temperature_c) AS temperature_c,
        avg(humidity) AS humidity, avg(rain_mm) AS rain_mm, avg(wind_speed_kmh) AS wind_speed_kmh,
        avg(air_pressure_hpa) AS air_pressure_hpa, avg(visibility_m) AS weather_visibility_m,
        {mode_sql("weather_condition")} AS sky
    FROM ({with_hour_start(CLEAN_WEATHER)}) GROUP BY 1, 2
"""

_TRAFFIC_WEATHER_JOIN = f"""
    SELECT *, ifnull(sky, 'Unknown') AS weather_condition
    FROM ({with_hour_start(CLEAN_TRAFFIC)}) LEFT JOIN ({_HOURLY_WEATHER}) USING (city, hour_start)
"""

TRAFFIC_WITH_HOURLY_WEATHER = f"""
    SELECT row_seq, area, date_time, vehicle_count, avg_speed_kmh, accident_count,
        ifnull(weather_rows, 0) AS weather_rows, temperature_c, humidity, rain_mm, wind_speed_kmh,
        air_pressure_hpa, weather_visibility_m, weather_condition
    FROM ({_TRAFFIC_WEATHER_JOIN})
"""

TRAFFIC_WITH_LATEST_WEATHER = query(
    """
    SELECT t.row_seq, t.area, t.date_time, w.row_seq AS weather_row_seq,
        date_diff('second', w.date_time, t.date_time) AS age_seconds,
        w.temperature_c, w.rain_mm, w.weather_condition
    FROM traffic t
    LEFT JOIN weather w ON w.date_time BETWEEN t.date_time - INTERVAL 3 HOUR AND t.date_time
    QUALIFY row_number() OVER (PARTITION BY t.row_seq ORDER BY w.date_time DESC, w.row_seq DESC) = 1
    """,
    traffic=CLEAN_TRAFFIC,
    weather=CLEAN_WEATHER,
)

WEATHER_IMPACT_BY_AREA = f"""
    SELECT area, weather_condition, count(*) AS readings, avg(avg_speed_kmh) AS avg_speed,
        count(*) FILTER (congestion_level = 'High') / count(*) AS high_share,
        1000 * sum(accident_count) / nullif(sum(vehicle_count), 0) AS accidents_per_1000,
        sum(avg_speed_kmh) FILTER (baseline IS NOT NULL) / sum(baseline) AS speed_ratio
    FROM (
        SELECT *, avg(avg_speed_kmh) FILTER (weather_condition = 'Clear')
            OVER (PARTITION BY area, hour(date_time)) AS baseline
        FROM ({_TRAFFIC_WEATHER_JOIN})
    )
    GROUP BY 1, 2
"""

TRAFFIC_AROUND_STORMS = query(
    """
    SELECT spell_start, phase, spell_hours, count(row_seq) AS readings,
        ifnull(sum(accident_count), 0)::BIGINT AS total_accidents,
        avg(avg_speed_kmh) AS avg_speed, avg(vehicle_count) AS avg_vehicles
    FROM phases LEFT JOIN traffic ON date_time >= opens AND date_time < closes
    GROUP BY 1, 2, 3
    """,
    traffic=CLEAN_TRAFFIC,
    spells=f"""
        SELECT min(hour_start) AS spell_start, count(*) AS spell_hours,
            max(hour_start) + INTERVAL 1 HOUR AS spell_end
        FROM (
            SELECT hour_start,
                hour_start - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour_start) AS spell
            FROM ({_HOURLY_WEATHER}) WHERE sky IN ('Storm', 'Snow')
        )
        GROUP BY spell
    """,
    phases="""
        SELECT *, 'during' AS phase, spell_start AS opens, spell_end AS closes FROM spells
        UNION ALL SELECT *, 'before', spell_start - INTERVAL 3 HOUR, spell_start FROM spells
        UNION ALL SELECT *, 'after', spell_end, spell_end + INTERVAL 3 HOUR FROM spells
    """,
)

WORST_ACCIDENT_DAYS = query(
    """
    SELECT area, year(day)::INT AS year,
        (row_number() OVER (PARTITION BY area, year(day) ORDER BY total_accidents DESC, day))::INT
            AS position,
        day, readings, total_accidents, ifnull(sky, 'Unknown') AS day_condition
    FROM daily LEFT JOIN skies USING (day) QUALIFY position <= 10
    """,
    daily=f"""
        SELECT area, date_time::DATE AS day, count(*) AS readings,
            ifnull(sum(accident_count), 0)::BIGINT AS total_accidents
        FROM ({CLEAN_TRAFFIC}) GROUP BY 1, 2
    """,
    skies=f"""
        SELECT date_time::DATE AS day, {mode_sql("weather_condition")} AS sky
        FROM ({CLEAN_WEATHER}) GROUP BY 1
    """,
)

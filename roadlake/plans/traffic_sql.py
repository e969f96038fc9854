"""DuckDB reference SQL for the traffic analytics jobs."""

from roadlake.plans.combined_sql import with_hour_start
from roadlake.plans.silver_sql import CLEAN_TRAFFIC
from roadlake.plans.sql_parts import TRAFFIC_MEASURES, present, query, respell, union

DERIVED_CONGESTION = f"""
    SELECT row_seq,
        CASE WHEN vehicle_count < 1000 AND {present("avg_speed_kmh")} > 60 THEN 'Low'
            WHEN vehicle_count > 4500 OR avg_speed_kmh < 15 THEN 'High'
            ELSE 'Medium' END AS derived_level,
        {respell(present("congestion_level"))} = derived_level AS agrees
    FROM raw_traffic
"""

CONGESTION_EPISODES = query(
    """
    SELECT area, min(hour_start) AS first_hour, count(DISTINCT hour_start) AS hour_count,
        count(*) AS readings, avg(avg_speed_kmh) AS avg_speed,
        sum(accident_count)::BIGINT AS total_accidents
    FROM traffic JOIN congested USING (area, hour_start) GROUP BY area, episode
    """,
    traffic=with_hour_start(CLEAN_TRAFFIC),
    congested="""
        SELECT area, hour_start, hour_start
            - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY area ORDER BY hour_start) AS episode
        FROM traffic GROUP BY area, hour_start
        HAVING count(*) FILTER (congestion_level = 'High') > count(*) / 2
    """,
)

RUSH_HOUR_PROFILE = f"""
    SELECT area, isodow(date_time)::INT AS weekday, hour(date_time)::INT AS hour_of_day,
        count(*) AS readings, avg(vehicle_count) AS avg_vehicles,
        quantile_cont(avg_speed_kmh, 0.15) AS speed_p15,
        quantile_cont(avg_speed_kmh, 0.5) AS speed_p50,
        quantile_cont(avg_speed_kmh, 0.85) AS speed_p85
    FROM ({CLEAN_TRAFFIC}) GROUP BY 1, 2, 3
"""

ROLLING_DAILY_TRAFFIC = query(
    """
    SELECT d.area, d.day, d.readings, d.avg_vehicles, count(*) AS week_readings,
        avg(t.avg_speed_kmh) AS week_avg_speed, sum(t.accident_count)::BIGINT AS week_accidents,
        y.avg_vehicles AS avg_vehicles_year_before
    FROM daily d
    JOIN traffic t ON t.area = d.area AND t.date_time::DATE BETWEEN d.day - 6 AND d.day
    LEFT JOIN daily y ON y.area = d.area AND y.day = d.day - 364
    GROUP BY ALL
    """,
    traffic=CLEAN_TRAFFIC,
    daily="""
        SELECT area, date_time::DATE AS day, count(*) AS readings,
            avg(vehicle_count) AS avg_vehicles
        FROM traffic GROUP BY 1, 2
    """,
)

SPEED_OUTLIERS = query(
    """
    SELECT *, 0.6745 * (speed - median_speed) / nullif(deviation, 0) AS score
    FROM spread WHERE abs(score) > 3.5
    """,
    centred=f"""
        SELECT row_seq, t.area, hour(t.date_time)::INT AS hour_of_day, r.avg_speed_kmh AS speed,
            median(r.avg_speed_kmh) OVER (PARTITION BY t.area, hour(t.date_time)) AS median_speed
        FROM ({CLEAN_TRAFFIC}) t JOIN raw_traffic r USING (row_seq)
        WHERE isfinite(r.avg_speed_kmh)
    """,
    spread="""
        SELECT *, median(abs(speed - median_speed)) OVER (PARTITION BY area, hour_of_day)
            AS deviation
        FROM centred
    """,
)

MONTHLY_MEASURE_DRIFT = query(
    """
    SELECT area, column_name, month, max(n) AS value_count, max(p) AS previous_count,
        max(abs(n_so_far / n - p_so_far / p)) AS distance
    FROM (
        SELECT *, count(is_now) OVER whole AS n, count(is_past) OVER whole AS p,
            count(is_now) OVER upward AS n_so_far, count(is_past) OVER upward AS p_so_far
        FROM (
            SELECT *, true AS is_now FROM cells
            UNION ALL BY NAME
            SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month), true AS is_past FROM cells
        )
        WINDOW whole AS (PARTITION BY area, column_name, month),
            upward AS (PARTITION BY area, column_name, month ORDER BY x)
    )
    WHERE n > 0 AND p > 0 GROUP BY 1, 2, 3
    """,
    traffic=CLEAN_TRAFFIC,
    cells=union(*(f"""
            SELECT area, '{name}' AS column_name, date_trunc('month', date_time)::DATE AS month,
                {name}::DOUBLE AS x
            FROM traffic WHERE {name} IS NOT NULL
            """ for name in TRAFFIC_MEASURES)),
)

"""DuckDB reference SQL for the timestamp format, late arrival and outage reports."""

from roadlake.plans.combined_sql import with_hour_start
from roadlake.plans.silver_sql import CLEAN_TRAFFIC, CLEAN_WEATHER
from roadlake.plans.sql_parts import TIME_FORMATS, query, time, parse_time_sql, union

_TIME_FORMAT_CASES = " ".join(
    f"WHEN {parse_time_sql(name)} IS NOT NULL THEN '{name}'" for name in TIME_FORMATS
)

TIME_LAYOUT_CENSUS = union(*(f"""
        SELECT '{table}' AS table_name, layout, count(*) AS row_count,
            min(t) AS earliest, max(t) AS latest,
            count(*) FILTER (layout = 'day_first' AND day(t) <= 12 AND day(t) <> month(t))
                AS ambiguous_rows
        FROM (
            SELECT {time()} AS t, CASE WHEN ifnull(date_time, '') = '' THEN 'missing'
                {_TIME_FORMAT_CASES} ELSE 'invalid' END AS layout
            FROM {table}
        )
        GROUP BY layout
        """ for table in ("raw_traffic", "raw_weather", "legacy_weather")))

LATE_ARRIVALS = union(*(f"""
        SELECT '{feed}' AS feed,
            CASE WHEN late = 0 THEN 'in_order' WHEN late <= 60 THEN 'minute'
                WHEN late <= 3600 THEN 'hour' WHEN late <= 86400 THEN 'day'
                WHEN late <= 604800 THEN 'week' ELSE 'longer' END AS band,
            count(*) AS row_count, max(late) AS max_seconds
        FROM (
            SELECT date_diff('second', t, max(t) OVER (ORDER BY row_seq)) AS late
            FROM (SELECT row_seq, {time()} AS t FROM raw_{feed}) WHERE t IS NOT NULL
        )
        GROUP BY band
        """ for feed in ("traffic", "weather")))

FEED_OUTAGES = query(
    """
    SELECT feed, area,
        lag(hour_start) OVER (PARTITION BY feed, area ORDER BY hour_start) + INTERVAL 1 HOUR
            AS first_hour,
        hour_start - INTERVAL 1 HOUR AS last_hour,
        date_diff('hour', first_hour, hour_start) AS hour_count
    FROM active QUALIFY hour_count >= 3
    """,
    active=f"""
        SELECT 'traffic' AS feed, area, hour_start FROM ({with_hour_start(CLEAN_TRAFFIC)})
        UNION SELECT 'weather', 'all', hour_start FROM ({with_hour_start(CLEAN_WEATHER)})
    """,
)

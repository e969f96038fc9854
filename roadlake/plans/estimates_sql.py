"""Exact DuckDB SQL reference queries for the approximate jobs."""

from roadlake.plans.silver_sql import CLEAN_TRAFFIC
from roadlake.plans.sql_parts import present, union

DISTINCT_IDS_BY_PERIOD = f"""
    SELECT area, period, count(*) AS readings, count(DISTINCT traffic_id) AS distinct_ids
    FROM (
        SELECT area, traffic_id,
            unnest([strftime(date_time, '%Y-%m'), strftime(date_time, '%Y'), 'all']) AS period
        FROM ({CLEAN_TRAFFIC})
    )
    GROUP BY 1, 2
"""

FREQUENT_VALUES = union(*(f"""
        SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS estimate
        FROM raw_traffic WHERE {present(name)} IS NOT NULL
        GROUP BY 2 HAVING 1000 * count(*) >= (SELECT count(*) FROM raw_traffic)
        """ for name in ("traffic_id", "date_time")))

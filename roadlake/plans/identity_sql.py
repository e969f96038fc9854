"""DuckDB SQL reference queries for reused IDs and duplicates that remain after cleaning."""

from roadlake.plans.silver_sql import CLEAN_TRAFFIC
from roadlake.plans.sql_parts import PAYLOAD_COLUMNS, payload, union

REUSED_IDS = union(*(f"""
        SELECT '{feed}' AS feed, {feed}_id AS reading_id, count(*) AS row_count,
            count(DISTINCT row({payload(columns)})) AS payload_count,
            min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
        FROM raw_{feed} WHERE {feed}_id <> -1
        GROUP BY 2 HAVING payload_count > 1
        """ for feed, columns in PAYLOAD_COLUMNS.items()))

REPEATS_AFTER_CLEANING = f"""
    SELECT row_seq, min(row_seq) OVER copies AS first_row_seq, count(*) OVER copies AS group_size,
        traffic_id = arg_min(traffic_id, row_seq) OVER copies AS same_id
    FROM ({CLEAN_TRAFFIC})
    WINDOW copies AS (PARTITION BY {", ".join(PAYLOAD_COLUMNS["traffic"])})
    QUALIFY row_seq > first_row_seq
"""

"""DuckDB SQL equivalents of the cleaning audit reports."""

from roadlake.plans.silver_sql import (
    CLEAN_TRAFFIC,
    FILTERED_TRAFFIC,
    FILTERED_WEATHER,
    has_id,
)
from roadlake.plans.sql_parts import (
    IN_LONDON,
    LABELS,
    MEASURES,
    PAYLOAD_COLUMNS,
    TRAFFIC_MEASURES,
    number,
    payload,
    present,
    query,
    respell,
    time,
    union,
)


def _row_checks_sql(feed: str) -> str:
    return f"""
        SELECT row_seq, min(row_seq) OVER copies AS first_copy,
            bool_or({has_id(feed)}) OVER copies AS some_id,
            {has_id(feed)} AS identified, {time()} IS NOT NULL AS timed, {IN_LONDON} AS placed
        FROM raw_{feed}
        WINDOW copies AS (PARTITION BY {payload(PAYLOAD_COLUMNS[feed])})
    """


def _changed_cells_sql(name: str) -> str:
    return f"""
        SELECT row_seq, {present(f"r.{name}")} AS sent, t.{name} AS kept
        FROM traffic t JOIN raw_traffic r USING (row_seq) WHERE sent IS DISTINCT FROM kept
    """


REJECTED_ROWS = union(*(f"""
        SELECT '{feed}' AS feed, row_seq,
            CASE WHEN row_seq > first_copy THEN 'repeat' WHEN NOT identified THEN 'no_id'
                WHEN NOT timed THEN 'bad_time' WHEN NOT placed THEN 'other_city' END AS reason,
            nullif(first_copy, row_seq) AS first_row_seq
        FROM ({_row_checks_sql(feed)}) WHERE reason IS NOT NULL
        """ for feed in PAYLOAD_COLUMNS))

CLEANING_FUNNEL = union(*(f"""
        SELECT '{feed}' AS feed, (SELECT count(*) FROM raw_{feed}) AS raw_rows,
            count(*) AS after_repeats,
            count(*) FILTER (identified) AS after_id,
            count(*) FILTER (identified AND timed) AS after_time,
            count(*) FILTER (identified AND timed AND placed) AS clean_rows,
            count(*) FILTER (some_id AND NOT identified AND timed AND placed) AS lost_readings
        FROM ({_row_checks_sql(feed)}) WHERE row_seq = first_copy
        """ for feed in PAYLOAD_COLUMNS))

CELL_REPAIR_LOG = query(
    union(
        *(f"""
            SELECT row_seq, '{name}' AS column_name,
                if(sent IS NULL, 'filled', 'clipped') AS action,
                sent::DOUBLE AS old_number, kept::DOUBLE AS new_number,
                NULL::VARCHAR AS old_label, NULL::VARCHAR AS new_label
            FROM ({_changed_cells_sql(name)})
            """ for name in TRAFFIC_MEASURES),
        *(f"""
            SELECT row_seq, '{name}',
                CASE WHEN sent IS NULL THEN 'filled' WHEN {respell("sent")} = kept THEN 'respelt'
                    ELSE 'replaced' END,
                NULL, NULL, sent, kept
            FROM ({_changed_cells_sql(name)})
            """ for name in LABELS["traffic"]),
    ),
    traffic=CLEAN_TRAFFIC,
)

LOST_READINGS = union(*(f"""
        SELECT '{feed}' AS feed, first_copy AS first_row_seq, row_seq AS usable_row_seq,
            {feed}_id AS reading_id, {time()} AS date_time
        FROM ({_row_checks_sql(feed)}) JOIN raw_{feed} USING (row_seq)
        WHERE identified AND timed AND placed
        QUALIFY row_seq = min(row_seq) OVER (PARTITION BY first_copy) AND row_seq > first_copy
        """ for feed in PAYLOAD_COLUMNS))

CLIPPING_IMPACT = query(
    union(*(f"""
            SELECT '{feed}' AS feed, '{name}' AS column_name, month, count(*) AS value_count,
                count(*) FILTER (sent < kept) AS raised_count,
                count(*) FILTER (sent > kept) AS lowered_count,
                avg(greatest(kept - sent, 0)) AS mean_raised_by,
                avg(greatest(sent - kept, 0)) AS mean_lowered_by, avg(kept) AS clipped_mean
            FROM (
                SELECT date_trunc('month', c.date_time)::DATE AS month,
                    {number(f"r.{name}")} AS sent, c.{name} AS kept
                FROM {feed} c JOIN raw_{feed} r USING (row_seq)
            )
            WHERE isfinite(sent) GROUP BY month
            """ for feed, measure_names in MEASURES.items() for name in measure_names)),
    traffic=FILTERED_TRAFFIC,
    weather=FILTERED_WEATHER,
)

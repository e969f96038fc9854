"""DuckDB SQL equivalents of the correction jobs, using a full recompute."""

from roadlake.feeds import TRAFFIC
from roadlake.plans.combined_sql import combined_report_sql
from roadlake.plans.silver_sql import (
    CLEAN_TRAFFIC,
    FILTERED_TRAFFIC,
    impute_traffic_sql,
    filter_traffic_sql,
)
from roadlake.plans.sql_parts import PAYLOAD_COLUMNS, query

CORRECTED_TRAFFIC = """
    SELECT * FROM raw_traffic ANTI JOIN traffic_corrections USING (row_seq)
    UNION ALL BY NAME
    SELECT * EXCLUDE (correction_id, withdrawn) FROM traffic_corrections
    QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY correction_id DESC) = 1
        AND NOT withdrawn
"""

_CORRECTED_FILTERED_TRAFFIC = filter_traffic_sql(f"({CORRECTED_TRAFFIC})")

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(b.{name} IS DISTINCT FROM a.{name}, '{name}', NULL)"
    for name in sorted(("traffic_id", *PAYLOAD_COLUMNS["traffic"]))
)

SILVER_CHANGES = query(
    f"""
    SELECT coalesce(b.row_seq, a.row_seq) AS row_seq,
        CASE WHEN b.row_seq IS NULL THEN 'added' WHEN a.row_seq IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        if(change_kind = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
    FROM original b FULL JOIN revised a ON a.row_seq = b.row_seq
    WHERE changed_columns IS DISTINCT FROM ''
    """,
    original=CLEAN_TRAFFIC,
    revised=impute_traffic_sql(_CORRECTED_FILTERED_TRAFFIC),
)

REVISED_COMBINED_ANALYSIS = combined_report_sql(
    impute_traffic_sql(_CORRECTED_FILTERED_TRAFFIC, FILTERED_TRAFFIC)
)

_NULL_IF_WITHDRAWN_EXPRS = ", ".join(
    f"CASE WHEN withdrawn IS NOT TRUE THEN {name} END AS {name}"
    for name in TRAFFIC.sent_columns
)

TRAFFIC_VERSIONS = f"""
    SELECT row_seq, row_number() OVER history AS version, correction_id AS valid_from,
        lead(correction_id) OVER history AS valid_to,
        CASE WHEN correction_id IS NULL THEN 'original' WHEN withdrawn THEN 'withdrawn'
            WHEN lag(withdrawn, 1, true) OVER history THEN 'added' ELSE 'replaced'
        END AS change_kind,
        {_NULL_IF_WITHDRAWN_EXPRS}
    FROM (FROM raw_traffic UNION ALL BY NAME SELECT DISTINCT * FROM traffic_corrections)
    WINDOW history AS (PARTITION BY row_seq ORDER BY correction_id NULLS FIRST)
"""

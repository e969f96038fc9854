"""DuckDB SQL equivalents of the upload jobs."""

from roadlake.plans.gold_sql import build_seasonal_report
from roadlake.plans.silver_sql import (
    FILTERED_TRAFFIC,
    impute_traffic_sql,
    impute_weather_sql,
    filter_traffic_sql,
    filter_weather_sql,
)
from roadlake.plans.sql_parts import integer, number, query, strip, time
from roadlake.schemas import RAW_TRAFFIC, RAW_WEATHER

_EXPECTED_COLUMNS = {"traffic": RAW_TRAFFIC.names[1:], "weather": RAW_WEATHER.names[1:]}


def _split_fields_sql(line_expr: str) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^,"]*),'
    return f"""
        CASE WHEN {line_expr} <> '' AND regexp_full_match({line_expr} || ',', '({field_pattern})+')
        THEN list_transform(
            regexp_extract_all({line_expr} || ',', '{field_pattern}', 1),
            lambda f: if(f[1] = '"', replace(f[2:length(f) - 1], '""', '"'), f)
        ) END
    """


_FILES = rf"""
    SELECT *, ifnull({_split_fields_sql("lines[1]")}, []) AS header_names,
        row_number() OVER (
            PARTITION BY feed, file_name ORDER BY uploaded_at DESC, upload_id DESC
        ) = 1 AS is_current
    FROM (
        SELECT *, string_split(
            replace(regexp_replace(csv_text, '^\x{{FEFF}}', ''), chr(13) || chr(10), chr(10)),
            chr(10)
        ) AS lines
        FROM csv_uploads
    )
"""

_LINES = f"""
    SELECT *, {_split_fields_sql("line")} AS fields, ifnull(len(fields) = len(header_names), false) AS good
    FROM (
        SELECT upload_id, feed, is_current, header_names, lines[1] AS first_line,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM ({_FILES})
    )
    WHERE line <> '' AND line <> first_line
"""


def current_lines_sql(feed: str) -> str:
    """Build SQL selecting the well-formed lines of a feed's latest uploads as string columns."""
    column_exprs = (
        f"nullif(fields[list_position(header_names, '{name}')], '') AS {name}"
        for name in _EXPECTED_COLUMNS[feed]
    )
    return f"""
        SELECT upload_id, line_no, {", ".join(column_exprs)}
        FROM ({_LINES}) WHERE feed = '{feed}' AND is_current AND good
    """


def _numbered_lines_sql(feed: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY upload_id, line_no) AS row_seq
        FROM ({current_lines_sql(feed)})
    """


LANDED_FILES = f"""
    SELECT feed, file_name, upload_id, strlen(csv_text) AS byte_count, sha256(csv_text) AS digest
    FROM ({_FILES}) WHERE is_current
"""

TRAFFIC_UPLOADS = f"""
    SELECT * REPLACE (
        {integer("traffic_id")} AS traffic_id,
        {integer("vehicle_count")} AS vehicle_count,
        {number("avg_speed_kmh")} AS avg_speed_kmh,
        {integer("accident_count")} AS accident_count,
        {integer("visibility_m")} AS visibility_m
    )
    FROM ({current_lines_sql("traffic")})
"""

UPLOAD_FINDINGS = query(
    """
    SELECT upload_id, is_current,
        ifnull(array_to_string(list_sort(
            list_filter(expected, lambda c: NOT list_contains(header_names, c))
        ), ','), '') AS absent_columns,
        ifnull(array_to_string(list_sort(list_distinct(
            list_filter(header_names, lambda c: NOT list_contains(expected, c))
        )), ','), '') AS extra_columns,
        (SELECT count(*) FROM judged j WHERE j.upload_id = f.upload_id AND good) AS good_lines,
        (SELECT count(*) FROM judged j WHERE j.upload_id = f.upload_id AND NOT good) AS bad_lines,
        (SELECT min(line_no) FROM judged j WHERE j.upload_id = f.upload_id AND NOT good)
            AS first_bad_line
    FROM files f
    """,
    judged=_LINES,
    files=f"""
        SELECT *, CASE feed WHEN 'traffic' THEN {_EXPECTED_COLUMNS["traffic"]}
            WHEN 'weather' THEN {_EXPECTED_COLUMNS["weather"]} ELSE [] END AS expected
        FROM ({_FILES})
    """,
)

UPLOAD_SCHEMAS = query(
    rf"""
    SELECT upload_id, place::INT AS position, column_name,
        CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match({strip("cell")}, '[+-]?\d+')
                AND try_cast({strip("cell")} AS BIGINT) IS NOT NULL) THEN 'integer'
            WHEN bool_and({number("cell")} IS NOT NULL) THEN 'decimal'
            WHEN bool_and({time("cell")} IS NOT NULL) THEN 'timestamp'
            ELSE 'text' END AS inferred_type,
        count(cell) AS filled_count
    FROM named LEFT JOIN (FROM cells WHERE cell <> '') USING (upload_id, place)
    GROUP BY upload_id, place, column_name
    """,
    named=f"""
        SELECT upload_id, unnest(header_names) AS column_name,
            generate_subscripts(header_names, 1) AS place
        FROM ({_FILES})
    """,
    cells=f"""
        SELECT upload_id, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
        FROM ({_LINES}) WHERE good
    """,
)

UPLOADED_WEATHER_SUMMARY = query(
    build_seasonal_report(impute_weather_sql(filter_weather_sql("uploaded"))),
    uploaded=_numbered_lines_sql("weather"),
)

CLEAN_TRAFFIC_UPLOADS = query(
    f"""
    SELECT upload_id, line_no, kept.* EXCLUDE (row_seq)
    FROM ({impute_traffic_sql(filter_traffic_sql("uploaded"), fills_from=FILTERED_TRAFFIC)}) kept
    JOIN uploaded USING (row_seq)
    """,
    uploaded=_numbered_lines_sql("traffic"),
)

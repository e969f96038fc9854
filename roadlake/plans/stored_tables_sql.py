"""DuckDB reference SQL for the stored table jobs."""

from roadlake.plans.silver_sql import CLEAN_WEATHER
from roadlake.plans.sql_parts import present, union
from roadlake.schemas import CLEAN_WEATHER as CLEAN_WEATHER_SCHEMA
from roadlake.sources.csv_tables import TYPE_NAMES


def _column_stats_sql(layer: str, table: str, source_sql: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, column_name, place::INTEGER AS position,
            count(name) AS row_count, count(name) - count(cell) AS missing_count,
            count(DISTINCT if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell))
                AS distinct_count
        FROM (SELECT *, row_number() OVER () AS place FROM (DESCRIBE {source_sql}))
        LEFT JOIN (
            FROM (SELECT ({present("COLUMNS(*)")})::VARCHAR FROM ({source_sql}))
            UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
        ) ON name = column_name
        GROUP BY column_name, place
    """


ARCHIVED_COLUMNS = union(
    _column_stats_sql("bronze", "archive", "FROM legacy_weather"),
    _column_stats_sql("silver", "archive", "FROM traffic_corrections"),
    _column_stats_sql(
        "gold", "notes", 'SELECT station_note AS "station.note" FROM legacy_weather'
    ),
)

_INFERRED_TYPE_EXPRS = ", ".join(
    f"'{f.name}:' || if(count({f.name}) OVER () > 0, '{TYPE_NAMES[f.dataType]}', 'text')"
    for f in CLEAN_WEATHER_SCHEMA
)

SCANNED_WEATHER = f"""
    SELECT *, concat_ws(',', {_INFERRED_TYPE_EXPRS}) AS inferred_types FROM ({CLEAN_WEATHER})
"""

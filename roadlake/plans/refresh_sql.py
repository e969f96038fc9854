"""DuckDB SQL reference queries for the contents of the lake after a refresh."""

from roadlake.plans.combined_sql import COMBINED_ANALYSIS
from roadlake.plans.gold_sql import TRAFFIC_SUMMARY, WEATHER_SUMMARY
from roadlake.plans.silver_sql import (
    CLEAN_TRAFFIC,
    CLEAN_WEATHER,
    MERGE_WEATHER_TRAFFIC,
)
from roadlake.plans.sql_parts import present, union
from roadlake.schemas import RAW_TRAFFIC, RAW_WEATHER


def _bronze_table_sql(table: str, columns: list[str]) -> str:
    return f"SELECT {', '.join(f'{present(name)} AS {name}' for name in columns)} FROM {table}"


def _inventory_entry_sql(table: str, query: str, control_total_expr: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
            ifnull({control_total_expr}, 0)::BIGINT AS control_total
        FROM ({query})
    """


BRONZE_TRAFFIC = _bronze_table_sql("raw_traffic", RAW_TRAFFIC.names)

BRONZE_WEATHER = _bronze_table_sql("raw_weather", RAW_WEATHER.names)

BRONZE_INVENTORY = union(
    _inventory_entry_sql("raw_traffic", BRONZE_TRAFFIC, "count(traffic_id)"),
    _inventory_entry_sql("raw_weather", BRONZE_WEATHER, "count(weather_id)"),
)

SILVER_INVENTORY = union(
    _inventory_entry_sql("clean_traffic", CLEAN_TRAFFIC, "sum(vehicle_count)"),
    _inventory_entry_sql("clean_weather", CLEAN_WEATHER, "sum(humidity)"),
    _inventory_entry_sql("merged_data", MERGE_WEATHER_TRAFFIC, "sum(humidity)"),
)

GOLD_INVENTORY = union(
    _inventory_entry_sql("weather_summary", WEATHER_SUMMARY, "sum(records_count)"),
    _inventory_entry_sql("traffic_summary", TRAFFIC_SUMMARY, "sum(total_vehicles)"),
    _inventory_entry_sql(
        "combined_analysis", COMBINED_ANALYSIS, "sum(total_accidents)"
    ),
)

LAKE_INVENTORY = union(
    f"SELECT 'bronze' AS layer, * FROM ({BRONZE_INVENTORY})",
    f"SELECT 'silver', * FROM ({SILVER_INVENTORY})",
    f"SELECT 'gold', * FROM ({GOLD_INVENTORY})",
)

LAYERS_AFTER_EACH_ATTEMPT = f"""
    SELECT attempt, layer, attempt = 2 OR layer = 'bronze' AS complete,
        if(complete, stored_rows, NULL) AS row_count
    FROM (
        SELECT unnest([1, 2]) AS attempt, layer, sum(row_count)::BIGINT AS stored_rows
        FROM ({LAKE_INVENTORY}) GROUP BY layer
    )
"""

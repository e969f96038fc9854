"""User-defined SQL reports and additional analyses on the silver tables."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlake.plans.enrichment import compute_weather_impact
from roadlake.plans.refresh import lake_with_silver
from roadlake.plans.silver import clean_traffic, clean_weather
from roadlake.plans.traffic import compute_rush_hour_profile
from roadlake.registry import job
from roadlake.sources.csv_tables import fit_for_csv, read_back_csv, write_csv
from roadlake.sources.lake import Lake
from roadlake.sources.scratch import output_root, short_lived

ACCIDENTS_BY_ROAD = """
    SELECT road_condition, congestion_level, count(*) AS readings,
        CAST(sum(accident_count) AS BIGINT) AS total_accidents
    FROM {traffic} GROUP BY road_condition, congestion_level HAVING sum(accident_count) > 0
"""

# Pre-aggregate both sides by hour so that hours with many readings do not skew the join.
ROAD_WEATHER = """
    WITH roads AS (
        SELECT city, date(date_time) AS day, hour(date_time) AS hour, road_condition,
            count(*) AS readings, sum(accident_count) AS accidents,
            sum(avg_speed_kmh) AS speed_sum, count(avg_speed_kmh) AS speed_count
        FROM {traffic} GROUP BY ALL
    ), skies AS (
        SELECT DISTINCT city, date(date_time) AS day, hour(date_time) AS hour, weather_condition
        FROM {weather}
    )
    SELECT trunc(day, 'month') AS month, ifnull(road_condition, 'Unknown') AS road_condition,
        ifnull(weather_condition, 'Unknown') AS weather_condition,
        sum(readings) AS readings, sum(accidents) AS total_accidents,
        try_divide(sum(speed_sum), sum(speed_count)) AS avg_speed
    FROM roads LEFT JOIN skies USING (city, day, hour) GROUP BY 1, 2, 3
"""

_CLEANERS = {"traffic": clean_traffic, "weather": clean_weather}
# Match quoted text and comments first so that table placeholders inside them are not substituted.
_SQL_TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
    r"|\{(?P<table>traffic|weather)\}|[{}]",
    re.DOTALL,
)


def run_sql(
    spark: SparkSession, sql: str, load_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Run SQL with ``{traffic}`` and ``{weather}`` table placeholders; other braces are literal."""

    def escape_braces(token: re.Match) -> str:
        return (
            token[0]
            if token["table"]
            else token[0].replace("{", "{{").replace("}", "}}")
        )

    table_names = {token["table"] for token in _SQL_TOKEN_PATTERN.finditer(sql)} - {
        None
    }
    tables = {name: load_table(name) for name in table_names}
    return (
        spark.sql(_SQL_TOKEN_PATTERN.sub(escape_braces, sql), **tables)
        if tables
        else spark.sql(sql)
    )


@job
def export_query(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sql: str = ACCIDENTS_BY_ROAD,
) -> DataFrame:
    """Export the result of a SQL query on the clean tables as CSV, and read it back.

    The query references the tables as ``{traffic}`` and ``{weather}``. Each is read from the
    silver layer if it exists under ``root``, and is otherwise cleaned from its raw feed.
    """
    lake = Lake(spark, output_root(spark, root))

    def load_silver_table(name: str) -> DataFrame:
        if lake.holds("silver", f"clean_{name}"):
            return lake.read("silver", f"clean_{name}")
        return _CLEANERS[name](spark, data_dir)

    with short_lived():
        result_df = fit_for_csv(run_sql(spark, sql, load_silver_table))
        path = f"{lake.root}/exports/query"
        write_csv(result_df, path)
    return read_back_csv(spark, path, result_df.schema)


@job
def publish_from_stored_silver(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    sql: str = ROAD_WEATHER,
    name: str = "road_weather",
) -> DataFrame:
    """Publish two analyses and a custom SQL report from silver to gold, and return the report.

    If ``root`` is given, its silver tables must exist and the raw feeds are not read. Otherwise,
    the raw feeds are first cleaned into a new lake. The default report counts readings and
    accidents by month, road condition and each weather condition observed in the same hour.
    """
    lake = lake_with_silver(spark, data_dir, root)
    silver_tables = {feed: lake.read("silver", f"clean_{feed}") for feed in _CLEANERS}
    with short_lived():
        reports = {
            "rush_hour_profile": compute_rush_hour_profile(silver_tables["traffic"]),
            "weather_impact_by_area": compute_weather_impact(
                silver_tables["traffic"], silver_tables["weather"]
            ),
            name: run_sql(spark, sql, silver_tables.get),
        }
        lake.write_all("gold", reports)
    return lake.read("gold", name)

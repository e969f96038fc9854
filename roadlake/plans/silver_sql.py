"""DuckDB reference SQL for the silver jobs."""

from roadlake.plans.sql_parts import (
    IN_LONDON,
    PAYLOAD_COLUMNS,
    TIME_FORMATS,
    TRAFFIC_MEASURES,
    WEATHER_MEASURES,
    clip,
    mode_sql,
    integer,
    number,
    payload,
    present,
    query,
    respell,
    season,
    time,
    union,
)


def deduplicate_sql(source: str, columns: tuple[str, ...]) -> str:
    """Build a query that deduplicates on ``columns``, keeping the first row by ``row_seq``."""
    return f"""
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {payload(columns)} ORDER BY row_seq) = 1
    """


def has_id(feed: str) -> str:
    """Build a predicate that checks a raw row's ID is neither missing nor the -1 sentinel."""
    return f"({present(f'{feed}_id')} IS NOT NULL AND {number(f'{feed}_id')} IS DISTINCT FROM -1)"


def filter_traffic_sql(
    source: str = "raw_traffic", layouts: tuple[str, ...] = tuple(TIME_FORMATS)
) -> str:
    """Build a query for valid, deduplicated traffic rows, clipped but not yet imputed."""
    return f"""
        SELECT row_seq, {integer("traffic_id")} AS traffic_id,
            coalesce({respell(present("area"))}, 'Nan') AS area,
            valid_time AS date_time,
            {clip(number("vehicle_count"), 0, 10000)} AS vehicle_count,
            {clip(number("avg_speed_kmh"), 3, 120)} AS avg_speed_kmh,
            {clip(number("accident_count"), 0, 20)} AS accident_count,
            nullif(congestion_level, '') AS congestion_level,
            nullif(road_condition, '') AS road_condition,
            {clip(number("visibility_m"), 50, 10000)} AS visibility_m,
            'London' AS city
        FROM (
            SELECT *, {time(layouts=layouts)} AS valid_time
            FROM ({deduplicate_sql(source, PAYLOAD_COLUMNS["traffic"])})
        )
        WHERE {has_id("traffic")} AND valid_time IS NOT NULL AND {IN_LONDON}
    """


def traffic_fills(filtered_sql: str) -> str:
    """Build a single-row query with the fill value (median or mode) of each traffic column."""
    return f"""
        SELECT trunc(median(vehicle_count)) AS vehicle_count,
            median(avg_speed_kmh) AS avg_speed_kmh,
            trunc(median(accident_count)) AS accident_count,
            trunc(median(visibility_m)) AS visibility_m,
            {mode_sql("area")} AS area,
            {mode_sql("congestion_level")} AS congestion_level,
            {mode_sql("road_condition")} AS road_condition
        FROM ({filtered_sql})
    """


def impute_traffic_sql(filtered_sql: str, fills_from: str | None = None) -> str:
    """Build a query that imputes null measures and invalid labels in filtered traffic rows.

    Fill values are computed from ``fills_from`` if given, otherwise from the rows themselves.
    """
    return f"""
        SELECT row_seq, traffic_id,
            if(s.area IN ('Camden', 'Chelsea', 'Islington', 'Southwark', 'Kensington'),
                s.area, f.area) AS area,
            date_time,
            trunc(coalesce(s.vehicle_count, f.vehicle_count))::BIGINT AS vehicle_count,
            coalesce(s.avg_speed_kmh, f.avg_speed_kmh) AS avg_speed_kmh,
            trunc(coalesce(s.accident_count, f.accident_count))::BIGINT AS accident_count,
            if(s.congestion_level IN ('Low', 'Medium', 'High'),
                s.congestion_level, f.congestion_level) AS congestion_level,
            if(s.road_condition IN ('Dry', 'Wet', 'Snowy', 'Damaged'),
                s.road_condition, f.road_condition) AS road_condition,
            trunc(coalesce(s.visibility_m, f.visibility_m))::BIGINT AS visibility_m,
            city
        FROM ({filtered_sql}) s, ({traffic_fills(fills_from or filtered_sql)}) f
    """


def filter_weather_sql(
    source: str = "raw_weather", extra: tuple[str, ...] = (), all_cities: bool = False
) -> str:
    """Build a query for valid, deduplicated weather rows, clipped but not yet imputed."""
    city = f"coalesce({respell(present('city'))}, 'London')"
    return f"""
        SELECT row_seq, {integer("weather_id")} AS weather_id,
            {clip(number("temperature_c"), 5, 35)} AS temperature_c,
            valid_time AS date_time,
            {clip(number("humidity"), 20, 100)} AS humidity,
            {clip(number("rain_mm"), 0, 100)} AS rain_mm,
            {season("valid_time")} AS season,
            {clip(number("wind_speed_kmh"), 0, 80)} AS wind_speed_kmh,
            {clip(number("visibility_m"), 50, 50000)} AS visibility_m,
            if(sky IN ('Rain', 'Fog', 'Storm', 'Snow'), sky, 'Clear') AS weather_condition,
            coalesce({clip(number("air_pressure_hpa"), 950, 1050)}, 1000) AS air_pressure_hpa,
            {city} AS city
            {"".join(f", {present(name)} AS {name}" for name in extra)}
        FROM (
            SELECT *, {time()} AS valid_time, {respell("weather_condition")} AS sky
            FROM ({deduplicate_sql(source, PAYLOAD_COLUMNS["weather"] + extra)})
        )
        WHERE {has_id("weather")} AND valid_time IS NOT NULL
            AND {f"{city} NOT IN ('', 'Unknown')" if all_cities else IN_LONDON}
    """


def weather_fill_values_sql(filtered_sql: str) -> str:
    """Build a query for the per-city medians used to impute weather measures."""
    return f"""
        SELECT city, median(temperature_c) AS temperature_c, trunc(median(humidity)) AS humidity,
            median(rain_mm) AS rain_mm, median(wind_speed_kmh) AS wind_speed_kmh,
            trunc(median(visibility_m)) AS visibility_m
        FROM ({filtered_sql}) GROUP BY city
    """


def impute_weather_sql(filtered_sql: str, fills_from: str | None = None) -> str:
    """Build a query that imputes null measures in filtered weather rows with per-city medians.

    Medians are computed from ``fills_from`` if given, otherwise from the rows themselves.
    """
    return f"""
        SELECT s.* REPLACE (
            coalesce(s.temperature_c, f.temperature_c) AS temperature_c,
            trunc(coalesce(s.humidity, f.humidity))::BIGINT AS humidity,
            coalesce(s.rain_mm, f.rain_mm) AS rain_mm,
            coalesce(s.wind_speed_kmh, f.wind_speed_kmh) AS wind_speed_kmh,
            trunc(coalesce(s.visibility_m, f.visibility_m))::BIGINT AS visibility_m
        )
        FROM ({filtered_sql}) s
        LEFT JOIN ({weather_fill_values_sql(fills_from or filtered_sql)}) f ON s.city = f.city
    """


FILTERED_TRAFFIC = filter_traffic_sql()
FILTERED_WEATHER = filter_weather_sql()
FILTERED_LEGACY_WEATHER = filter_weather_sql(
    "(SELECT *, NULL::DOUBLE AS air_pressure_hpa FROM legacy_weather)",
    extra=("station_note",),
)

CLEAN_TRAFFIC = impute_traffic_sql(FILTERED_TRAFFIC)

CLEAN_WEATHER = impute_weather_sql(FILTERED_WEATHER)

CLEAN_LEGACY_WEATHER = impute_weather_sql(FILTERED_LEGACY_WEATHER)

MERGE_WEATHER_TRAFFIC = query(
    "SELECT weather.* FROM weather LEFT JOIN traffic USING (date_time, city)",
    traffic=CLEAN_TRAFFIC,
    weather=CLEAN_WEATHER,
)

CLEAN_TRAFFIC_STRICT_TIMES = query(
    """
    SELECT date_trunc('month', t.date_time)::DATE AS month,
        count(s.row_seq) AS strict_rows, count(*) AS all_rows,
        coalesce(sum(s.vehicle_count), 0)::BIGINT AS strict_vehicles,
        coalesce(sum(t.vehicle_count), 0)::BIGINT AS all_vehicles
    FROM traffic t LEFT JOIN strict_traffic s ON s.row_seq = t.row_seq
    GROUP BY 1
    """,
    traffic=CLEAN_TRAFFIC,
    strict_traffic=impute_traffic_sql(filter_traffic_sql(layouts=("canonical",))),
)

FILL_STATISTICS = query(
    union(
        *(
            f"""
            SELECT '{feed}' AS feed, '{name}' AS column_name,
                (SELECT {name} FROM {feed}_fills)::DOUBLE AS fill_number,
                NULL::VARCHAR AS fill_label, count(*) - count({name}) AS missing_rows
            FROM {feed}
            """
            for feed, names in (
                ("traffic", TRAFFIC_MEASURES),
                ("weather", WEATHER_MEASURES[:5]),
            )
            for name in names
        ),
        *(f"""
            SELECT 'traffic', '{name}', NULL, (SELECT {name} FROM traffic_fills),
                count(*) - count({present(name)})
            FROM raw_traffic SEMI JOIN traffic USING (row_seq)
            """ for name in ("area", "congestion_level", "road_condition")),
    ),
    traffic=FILTERED_TRAFFIC,
    weather=FILTERED_WEATHER,
    traffic_fills=traffic_fills("FROM traffic"),
    weather_fills=weather_fill_values_sql("FROM weather"),
)

MONTHLY_TRAFFIC_TOTALS = f"""
    SELECT date_trunc('month', date_time)::DATE AS month, count(*) AS row_count,
        coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
        min(date_time) AS first_time, max(date_time) AS last_time
    FROM ({CLEAN_TRAFFIC}) GROUP BY 1
"""

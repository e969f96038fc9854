"""Helpers for building the DuckDB reference SQL that defines each job's expected output.

The SQL favours readability over performance and shares no logic with the jobs it validates.
"""

TRAFFIC_MEASURES = ("vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m")
WEATHER_MEASURES = (
    "temperature_c",
    "humidity",
    "rain_mm",
    "wind_speed_kmh",
    "visibility_m",
    "air_pressure_hpa",
)
MEASURES = {"traffic": TRAFFIC_MEASURES, "weather": WEATHER_MEASURES}
LABELS = {
    "traffic": ("area", "congestion_level", "road_condition", "city"),
    "weather": ("season", "weather_condition", "city"),
}
PAYLOAD_COLUMNS = {
    feed: ("date_time", *MEASURES[feed], *LABELS[feed]) for feed in MEASURES
}

TIME_FORMATS = {
    "canonical": "%Y-%m-%d %H:%M:%S",
    "day_first": "%d/%m/%Y %H:%M",
    "iso_minutes": "%Y-%m-%dT%H:%M",
    "iso_seconds": "%Y-%m-%dT%H:%M:%S",
}


def query(select: str, **ctes: str) -> str:
    """Prefix a query with materialized CTEs, each of which may reference earlier ones."""
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\n{select}"


def union(*selects: str) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def present(column: str) -> str:
    """Convert NaN and empty strings to null in a column of any type."""
    null_values = (
        f"CASE typeof({column}) WHEN 'DOUBLE' THEN ['nan', '-nan'] ELSE [''] END"
    )
    return f"CASE WHEN NOT list_contains({null_values}, {column}::VARCHAR) THEN {column} END"


def payload(columns: tuple[str, ...]) -> str:
    """Build the comma-separated deduplication key, normalizing missing values to null."""
    return ", ".join(map(present, columns))


def strip(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def respell(expr: str) -> str:
    """Trim and title-case a string expression."""
    tokens = rf"regexp_extract_all({strip(expr)}, '\pL+|\PL+')"
    capitalised = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string({capitalised}, ''), '') END"


def number(column: str, sql_type: str = "DOUBLE") -> str:
    """Cast a numeric or string column to ``sql_type``, or null if missing or non-numeric."""
    trimmed = strip(f"{column}::VARCHAR")
    is_numeric_string = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    is_typed = f"typeof({column}) <> 'VARCHAR' AND {present(column)} IS NOT NULL"
    return f"CASE WHEN {is_typed} OR {is_numeric_string} THEN try_cast({trimmed} AS {sql_type}) END"


def integer(column: str) -> str:
    """Cast a column to BIGINT, truncating any fractional part."""
    return f"try_cast(trunc({number(column, 'DECIMAL(38, 18)')}) AS BIGINT)"


def parse_time_sql(format_name: str, expr: str = "date_time") -> str:
    """Parse a timestamp in one format, returning null unless it round-trips to the same string."""
    pattern = TIME_FORMATS[format_name]
    parsed = f"try_strptime({expr}, '{pattern}')"
    is_valid = f"strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def time(
    expr: str = "date_time", layouts: tuple[str, ...] = tuple(TIME_FORMATS)
) -> str:
    """Parse a timestamp with the first matching format in ``layouts``, or null if none match."""
    return f"coalesce({', '.join(parse_time_sql(format_name, expr) for format_name in layouts)})"


def season(timestamp: str) -> str:
    """Map a timestamp to its meteorological season."""
    return f"""
        CASE WHEN month({timestamp}) IN (3, 4, 5) THEN 'Spring'
            WHEN month({timestamp}) IN (6, 7, 8) THEN 'Summer'
            WHEN month({timestamp}) IN (9, 10, 11) THEN 'Autumn'
            WHEN month({timestamp}) IN (12, 1, 2) THEN 'Winter' END
    """


def clip(value: str, low: float | str, high: float | str) -> str:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"


def round_sql(value: str) -> str:
    """Round to two decimals, treating values within floating-point error of a tie as ties."""
    return f"round(round(({value}) * 100, 7)) / 100"


def mode_sql(label: str) -> str:
    """Build an aggregate for the most frequent non-null label, choosing the smallest on ties."""
    sort_key = "lambda entry: {'rarity': -entry.value::BIGINT, 'text': entry.key}"
    return f"list_min(list_transform(map_entries(histogram({label})), {sort_key})).text"


def unpivot_measures_sql(feed: str) -> str:
    """Unpivot a feed's raw measures to ``column_name`` and ``value`` (null unless finite)."""
    unpivoted = union(
        *(
            f"SELECT '{m}' AS column_name, {number(m)} AS v FROM raw_{feed}"
            for m in MEASURES[feed]
        )
    )
    return f"SELECT column_name, CASE WHEN isfinite(v) THEN v END AS value FROM ({unpivoted})"


IN_LONDON = f"coalesce({strip(present('city'))}, 'London') = 'London'"

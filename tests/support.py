"""Test helpers for writing small input tables and comparing results."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType

from roadlake.plans.sql_parts import MEASURES, unpivot_measures_sql
from roadlake.schemas import (
    DOUBLE,
    LONG,
    RAW_TRAFFIC,
    RAW_WEATHER,
    TEXT,
    TIME,
    build_schema,
)

LEGACY_COLUMNS = [name for name in RAW_WEATHER.names[1:] if name != "air_pressure_hpa"]

SCHEMAS = {
    "raw_traffic": RAW_TRAFFIC,
    "raw_weather": RAW_WEATHER,
    "legacy_weather": build_schema(
        row_seq=LONG, **dict.fromkeys(sorted(LEGACY_COLUMNS), TEXT), station_note=TEXT
    ),
    "traffic_corrections": build_schema(
        RAW_TRAFFIC, correction_id=LONG, withdrawn=BooleanType()
    ),
    "csv_uploads": build_schema(
        upload_id=LONG, feed=TEXT, file_name=TEXT, uploaded_at=TIME, csv_text=TEXT
    ),
    "column_rules": build_schema(
        rule_column=TEXT,
        min_value=DOUBLE,
        max_value=DOUBLE,
        fill_number=DOUBLE,
        allowed_labels=ArrayType(TEXT),
        fill_label=TEXT,
    ),
}


def make_traffic_row(row_seq, **values):
    """Return a valid raw traffic row, overriding the defaults with `values`."""
    defaults = [
        row_seq,
        row_seq,
        "Camden",
        "2024-01-15 08:10:00",
        100,
        50.0,
        1,
        "Low",
        "Dry",
        1000,
    ]
    return dict(zip(RAW_TRAFFIC.names, [*defaults, "London"], strict=True)) | values


def make_weather_row(row_seq, **values):
    """Return a valid raw weather row, overriding the defaults with `values`."""
    defaults = [
        row_seq,
        row_seq,
        10.0,
        "2024-01-15 08:00:00",
        60,
        1.0,
        "Winter",
        10.0,
        "4000",
        "Rain",
    ]
    return (
        dict(zip(RAW_WEATHER.names, [*defaults, 1010.0, "London"], strict=True))
        | values
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet from lists of dicts. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def create_df(spark, rows, schema):
    """Create a DataFrame from a list of dicts."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_finite_values(data_dir):
    """Return the sorted finite values of each raw measure, keyed by (feed, column)."""
    values = {(feed, name): [] for feed, names in MEASURES.items() for name in names}
    for feed in MEASURES:
        sql = f"FROM ({unpivot_measures_sql(feed)}) WHERE value IS NOT NULL ORDER BY value"
        for row in run_sql(sql, data_dir).to_pylist():
            values[feed, row["column_name"]].append(row["value"])
    return values


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows (tuples or dicts) match in any order, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]

    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=sort_key,
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

"""Schema definitions for the raw, clean and report tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns from ``base``, overridden or extended by ``types``."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | types).items()
        ]
    )


RAW_TRAFFIC = build_schema(
    row_seq=LONG,
    traffic_id=LONG,
    area=TEXT,
    date_time=TEXT,
    vehicle_count=LONG,
    avg_speed_kmh=DOUBLE,
    accident_count=LONG,
    congestion_level=TEXT,
    road_condition=TEXT,
    visibility_m=LONG,
    city=TEXT,
)

RAW_WEATHER = build_schema(
    row_seq=LONG,
    weather_id=LONG,
    temperature_c=DOUBLE,
    date_time=TEXT,
    humidity=LONG,
    rain_mm=DOUBLE,
    season=TEXT,
    wind_speed_kmh=DOUBLE,
    visibility_m=TEXT,
    weather_condition=TEXT,
    air_pressure_hpa=DOUBLE,
    city=TEXT,
)

CLEAN_TRAFFIC = build_schema(RAW_TRAFFIC, date_time=TIME)

CLEAN_WEATHER = build_schema(RAW_WEATHER, date_time=TIME, visibility_m=LONG)

WEATHER_SUMMARY = build_schema(
    city=TEXT,
    season=TEXT,
    records_count=LONG,
    avg_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    total_rainfall=DOUBLE,
    most_common_condition=TEXT,
)

TRAFFIC_SUMMARY = build_schema(
    area=TEXT,
    road_condition=TEXT,
    records_count=LONG,
    total_vehicles=LONG,
    avg_speed=DOUBLE,
    total_accidents=LONG,
    avg_visibility=DOUBLE,
)

COMBINED_ANALYSIS = build_schema(
    analysis_day=TIME,
    area=TEXT,
    weather_condition=TEXT,
    traffic_measurements=LONG,
    weather_measurements=LONG,
    avg_temperature=DOUBLE,
    avg_traffic_speed=DOUBLE,
    total_accidents=LONG,
    avg_vehicle_count=DOUBLE,
)

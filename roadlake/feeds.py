"""Definitions and cleaning rules for the two built-in feeds.

Use ``dataclasses.replace`` on ``TRAFFIC`` or ``WEATHER`` to override the bounds, labels,
timestamp formats or city.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from roadlake import schemas
from roadlake.functions.times import TIMESTAMP_FORMATS
from roadlake.rules import Label, Measure, Rule


@dataclass(frozen=True)
class Feed:
    """A stream of readings with ``row_seq`` (arrival order), an id, ``date_time`` and ``city``.

    A missing city defaults to ``home_city``. Readings from other cities are dropped unless
    ``all_cities`` is set.
    """

    name: str
    schema: StructType
    measures: tuple[Measure, ...]
    labels: tuple[Label, ...]
    layouts: tuple[str, ...] = TIMESTAMP_FORMATS
    home_city: str = "London"
    all_cities: bool = False
    recompute_season: bool = False

    @property
    def id_column(self) -> str:
        """The name of the source id column. Sources reuse ids, so it is not a unique key."""
        return f"{self.name}_id"

    @property
    def raw_table(self) -> str:
        """The name of the feed's raw input table."""
        return f"raw_{self.name}"

    @property
    def clean_schema(self) -> StructType:
        """The schema after cleaning."""
        measure_types = {
            m.name: schemas.LONG if m.whole else schemas.DOUBLE for m in self.measures
        }
        return schemas.build_schema(
            self.schema, date_time=schemas.TIME, **measure_types
        )

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The repair rules for all measures and labels."""
        return self.measures + self.labels

    @property
    def sent_columns(self) -> list[str]:
        """The names of the columns populated by the source system."""
        return [name for name in self.schema.names if name != "row_seq"]

    @property
    def measure_names(self) -> list[str]:
        """The names of the numeric columns."""
        return [measure.name for measure in self.measures]

    @property
    def label_names(self) -> list[str]:
        """The names of all categorical columns, with or without a rule."""
        excluded = {self.id_column, "date_time", *self.measure_names}
        return [name for name in self.sent_columns if name not in excluded]

    def measure(self, name: str) -> Measure:
        """Return the rule for the named numeric column."""
        return self.measures[self.measure_names.index(name)]


# Allowed label values in the silver tables.
AREAS = ("Camden", "Chelsea", "Islington", "Southwark", "Kensington")
CONGESTION_LEVELS = ("Low", "Medium", "High")
ROAD_CONDITIONS = ("Dry", "Wet", "Snowy", "Damaged")
WEATHER_CONDITIONS = ("Clear", "Rain", "Fog", "Storm", "Snow")

# Sentinel value that source systems use for a missing id.
MISSING_ID = -1

TRAFFIC = Feed(
    name="traffic",
    schema=schemas.RAW_TRAFFIC,
    # Valid range of each traffic measure.
    measures=(
        Measure("vehicle_count", 0, 10_000, whole=True),
        Measure("avg_speed_kmh", 3, 120),
        Measure("accident_count", 0, 20, whole=True),
        Measure("visibility_m", 50, 10_000, whole=True),
    ),
    labels=(
        Label("area", AREAS, respell=True, missing_as="Nan"),
        Label("congestion_level", CONGESTION_LEVELS),
        Label("road_condition", ROAD_CONDITIONS),
    ),
)

WEATHER = Feed(
    name="weather",
    schema=schemas.RAW_WEATHER,
    # Valid range of each weather measure.
    measures=(
        Measure("temperature_c", 5, 35),
        Measure("humidity", 20, 100, whole=True),
        Measure("rain_mm", 0, 100),
        Measure("wind_speed_kmh", 0, 80),
        Measure("visibility_m", 50, 50_000, whole=True),
        Measure("air_pressure_hpa", 950, 1050, default=1000.0),
    ),
    labels=(
        Label("weather_condition", WEATHER_CONDITIONS, respell=True, default="Clear"),
    ),
    recompute_season=True,
)

FEEDS = (TRAFFIC, WEATHER)

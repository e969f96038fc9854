"""Medallion data lake stored at ``<root>/<layer>/<table>`` on any Spark-supported file system."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlake import schemas
from roadlake.operators.columns import ensure_columns
from roadlake.session import run_concurrently
from roadlake.sources.csv_tables import fit_for_csv, read_back_csv, write_csv
from roadlake.sources.folders import Folder

# Schemas of the built-in tables that a refresh writes. A layer may also contain other tables.
LAYERS = {
    "bronze": {
        "raw_traffic": schemas.RAW_TRAFFIC,
        "raw_weather": schemas.RAW_WEATHER,
    },
    "silver": {
        "clean_traffic": schemas.CLEAN_TRAFFIC,
        "clean_weather": schemas.CLEAN_WEATHER,
        "merged_data": schemas.CLEAN_WEATHER,
    },
    "gold": {
        "weather_summary": schemas.WEATHER_SUMMARY,
        "traffic_summary": schemas.TRAFFIC_SUMMARY,
        "combined_analysis": schemas.COMBINED_ANALYSIS,
    },
}
FILE_FORMATS = ("csv", "parquet")


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its last write did not complete."""


@dataclass(frozen=True)
class Lake:
    """Reads and writes raw (bronze), clean (silver) and report (gold) tables under one root.

    Each table has a metadata file in its layer's ``_tables`` directory. The file is cleared before
    a write and records the format and schema afterwards, so only fully written tables are
    readable. ``file_format`` applies to new writes. CSV is the most portable; Parquet is smaller
    and faster, and is recommended for large lakes.
    """

    spark: SparkSession
    root: str
    file_format: str = "csv"

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {self.file_format!r}"
            )

    def path(self, layer: str, table: str) -> str:
        """Return the directory path of a table."""
        return f"{self._layer(layer).path}/{_encode_folder_name(table)}"

    def holds(self, layer: str, table: str) -> bool:
        """Return whether the table exists and its last write completed."""
        return bool(self._read_note(layer, table))

    def tables(self, layer: str) -> list[str]:
        """Return the sorted names of the fully written tables in a layer."""
        names = (unquote(folder.name) for folder in self._layer(layer).subfolders())
        return sorted({name for name in names if self.holds(layer, name)})

    def write(self, layer: str, table: str, df: DataFrame) -> None:
        """Overwrite the data and schema of one table."""
        self.write_all(layer, {table: df})

    def write_all(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in a layer concurrently.

        For built-in tables, missing columns are added as null and extra columns are kept. If any
        write fails, all the given tables are unreadable until rewritten, so readers never mix old
        and new versions. Other tables in the layer are unaffected.
        """
        conformed = {
            table: self._shaped(layer, table, df) for table, df in tables.items()
        }
        for table in conformed:
            self._layer(layer).write_note(_metadata_path(table))
        run_concurrently(
            self.spark,
            *(partial(self._store, layer, *item) for item in conformed.items()),
        )
        for table, df in conformed.items():
            metadata = {"format": self.file_format, "schema": df.schema.jsonValue()}
            self._layer(layer).write_note(_metadata_path(table), json.dumps(metadata))

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table with its stored schema, raising if it is missing or partially written."""
        path = self.path(layer, table)
        metadata_json = self._read_note(layer, table)
        if not metadata_json:
            raise IncompleteTableError(
                f"{path} is absent or was not written to the end"
            )
        metadata = json.loads(metadata_json)
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return read_back_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _layer(self, layer: str) -> Folder:
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {tuple(LAYERS)}, not {layer!r}")
        return Folder(self.spark, f"{self.root}/{layer}")

    def _read_note(self, layer: str, table: str) -> str:
        layer_dir = self._layer(layer)
        metadata_path = _metadata_path(table)
        return (
            layer_dir.read_note(metadata_path) if layer_dir.holds(metadata_path) else ""
        )

    def _shaped(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        df = fit_for_csv(df) if self.file_format == "csv" else df
        expected_schema = LAYERS.get(layer, {}).get(table)
        return ensure_columns(df, expected_schema) if expected_schema else df

    def _store(self, layer: str, table: str, df: DataFrame) -> None:
        if self.file_format == "csv":
            write_csv(df, self.path(layer, table))
        else:
            df.write.mode("overwrite").parquet(self.path(layer, table))


def _encode_folder_name(table: str) -> str:
    """Percent-encode a table name to prevent hidden paths, glob expansion and path traversal."""
    if not table:
        raise ValueError("a table needs a name")
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(table, safe=" ")
    )


def _metadata_path(table: str) -> str:
    return f"_tables/{_encode_folder_name(table)}.json"

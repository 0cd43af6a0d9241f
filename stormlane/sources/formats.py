"""Read raw tables with their declared schemas, and write Parquet and CSV."""

from __future__ import annotations

import hashlib
import urllib.parse
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormlane.functions.city import DEFAULT_CITY, City
from stormlane.functions.times import parse_iso
from stormlane.sources.files import StoragePath
from stormlane.sources.schemas import (
    RAW_TABLES,
    Schema,
    to_struct_type,
    columns_of_type,
    to_ddl,
)

MULTILINE_CSV_SETTING = "spark.stormlane.multilineCsv"

# RFC 4180 in UTF-8 with a header. Leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unquoted empty fields are always null. Setting an unused null marker preserves quoted ones as empty strings.
_UNUSED_NULL_MARKER = "\u0000null"
_UNLIMITED_FILE_AGE = "365000d"


def read_csv(
    spark: SparkSession, path: str | list[str], schema: Schema, multiline: bool = False
) -> DataFrame:
    """Read CSV columns by position with a declared schema. Values that cannot be parsed become null.

    ``multiline`` allows line breaks in quoted fields, but prevents Spark from splitting a file across tasks.
    """
    timestamp_columns = columns_of_type(schema, "timestamp_ntz")
    read_schema = to_ddl({**schema, **dict.fromkeys(timestamp_columns, "string")})
    options = {
        **_CSV_DIALECT,
        "mode": "PERMISSIVE",
        "nullValue": _UNUSED_NULL_MARKER,
        "multiLine": multiline,
    }
    df = spark.read.schema(read_schema).options(**options).csv(path)
    return df.withColumns({name: parse_iso(name) for name in timestamp_columns})


def write_csv(rows: DataFrame, path: str, replace: bool = True) -> None:
    """Write a folder of CSV files, one per task."""
    timestamp_columns = columns_of_type(dict(rows.dtypes), "timestamp_ntz")
    formatted_df = rows.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    )
    formatted_df.write.mode(_save_mode(replace)).options(**_CSV_DIALECT).csv(path)


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with the given schema from local records, using Arrow to avoid a Python worker."""
    struct_type = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read Parquet from ``paths``, or return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else from_records(spark, [], schema)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream Parquet files regardless of age. By default, Spark skips files over a week older than the latest."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **options)
        .parquet(path)
    )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose ``rows`` metric holds the row count after the next action."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def write_parquet(
    rows: DataFrame, path: str, replace: bool = True, partition_by: Sequence[str] = ()
) -> int:
    """Write a Parquet table and return its row count, collected in the same pass."""
    observed_df, observation = observe_row_count(rows)
    observed_df.write.mode(_save_mode(replace)).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return observation.get.get("rows", 0)


def _save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


@dataclass(frozen=True)
class RawFolder:
    """A folder that holds each of ``RAW_TABLES`` as a file or folder named ``<table>.parquet`` or ``<table>.csv``.

    Line breaks in CSV fields require ``multiline_csv``, or ``MULTILINE_CSV_SETTING`` to allow them session-wide.
    ``city`` is the configuration of the city the data covers.
    """

    spark: SparkSession
    path: str
    multiline_csv: bool = False
    city: City = DEFAULT_CITY

    def find(self, table: str) -> StoragePath | None:
        candidates = (
            StoragePath(self.spark, f"{self.path}/{table}.{suffix}")
            for suffix in ("parquet", "csv")
        )
        return next((location for location in candidates if location.exists()), None)

    def locate(self, table: str) -> StoragePath:
        if location := self.find(table):
            return location
        raise FileNotFoundError(
            f"{self.path} holds neither {table}.parquet nor {table}.csv."
        )

    def read_or_empty(self, table: str) -> DataFrame:
        return (
            self.read(table)
            if self.find(table)
            else from_records(self.spark, [], to_ddl(RAW_TABLES[table]))
        )

    def read(self, table: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``files``."""
        schema = RAW_TABLES[table]
        paths = [self.locate(table).path] if files is None else list(files)
        if paths and self.locate(table).path.endswith(".csv"):
            multiline = (
                self.multiline_csv
                or self.spark.conf.get(MULTILINE_CSV_SETTING, "false").lower() == "true"
            )
            return read_csv(self.spark, paths, schema, multiline)
        return read_parquet(self.spark, paths, to_ddl(schema))

    def files(self, table: str) -> dict[str, str]:
        """Map each of the table's file paths to a fingerprint that changes when the file does."""
        paths = map(urllib.parse.unquote, self.read_or_empty(table).inputFiles())
        return {
            path: StoragePath(self.spark, path).fingerprint() for path in sorted(paths)
        }

    def version(self, table: str) -> str:
        """Return a filename-safe hash of the table's current file fingerprints."""
        return hashlib.sha256(
            "\n".join(self.files(table).values()).encode()
        ).hexdigest()[:16]

    def column_names(self, table: str) -> list[str]:
        """Return the column names found in the table's files, regardless of its declared schema."""
        path = self.locate(table).path
        reader = (
            self.spark.read.options(**_CSV_DIALECT).csv
            if path.endswith(".csv")
            else self.spark.read.parquet
        )
        return reader(path).columns

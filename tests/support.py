"""Helpers for building small test inputs and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import csv
import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from stormlane.models.eta import EtaModels, SegmentModel
from stormlane.queries import statements
from stormlane.sources.schemas import RAW_TABLES

Rows = list[dict]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The test session's time zone has a DST gap soon after ``START_TIME``, which both UTC and local timestamps cross.
SESSION_TIME_ZONE = "America/New_York"
START_TIME = datetime(2025, 3, 8, 18)
CENTRE = (10.78, 106.70)
# Predict 30 minutes plus 5 minutes per kilometre for both service types.
STUB_MODELS = EtaModels(
    [
        SegmentModel(
            service_type,
            "normal",
            ["shipping_km"],
            trained=True,
            intercept=30.0,
            coefficients=[5.0],
        )
        for service_type in ("3h", "5h")
    ]
)


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def to_local_time(utc_time: datetime | None) -> datetime | None:
    return utc_time and utc_time + timedelta(hours=7)


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (lat, lng) points."""
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def make_endpoints(sender: tuple, receiver: tuple) -> dict:
    return dict(
        zip(
            ("sender_lat", "sender_lng", "receiver_lat", "receiver_lng"),
            (*sender, *receiver),
        )
    )


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    schema_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in schema.items()
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema_ddl)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression over a column ``x`` containing the given values."""
    df = make_df(spark, {"x": data_type}, ({"x": value} for value in values))
    return df.select(expression).toArrow()[0].to_pylist()


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_raw_rows(folder: str, table: str) -> Rows:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_message(
    msg_id: int,
    received_at: datetime,
    payload: Mapping | str | None,
    **overrides: object,
) -> dict:
    raw_payload = (
        json.dumps(payload, default=datetime.isoformat)
        if isinstance(payload, Mapping)
        else payload
    )
    return {
        "msg_id": msg_id,
        "received_at": received_at,
        "payload": raw_payload,
        "file_name": f"order_{msg_id}.json",
        **overrides,
    }


def collect_rows(result: DataFrame | pa.Table | Rows) -> Rows:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def run_named_sql(folder: str, name: str) -> Rows:
    """Run one of the library's named SQL statements in DuckDB against a folder of raw tables."""
    return run_sql(folder, statements.statement(name))


def run_sql(folder: str, sql: str, tables: Iterable[str] = tuple(RAW_TABLES)) -> Rows:
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def read_csv_rows(folder: str) -> Rows:
    """Read the rows from a folder that contains exactly one CSV file."""
    (csv_path,) = Path(folder).glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def assert_same_rows(
    actual: DataFrame | pa.Table | Rows,
    expected: DataFrame | Rows,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=float_columns.__contains__)

    def row_sort_key(row: dict) -> list:
        return [
            (0, 0) if row[name] is None else (1, _to_sort_key(row[name]))
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        mismatches = {
            name: expected_row[name]
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _to_sort_key(value: object) -> object:
    return float(f"{value:.7g}") if isinstance(value, float) else value


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=10 * tolerance)

"""Strict JSON and CSV parsing, and name normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName, column, finite, reusable

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "__seal"

_QUOTED_PART = r'"((?:[^"]++|"")*+)'
_CSV_CELL = rf',((?:{_QUOTED_PART}"?)?[^,]*+)'
_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_BYTE_ORDER_MARK = "\ufeff"


@reusable
def json_object(payload: ColumnOrName, fields: str) -> Column:
    """Parse the payload into a struct with the DDL schema ``fields``; null unless it is exactly one JSON object.

    A numeric field with a non-numeric value is null. A ``variant`` field is null only if it is absent.
    ``from_json`` ignores trailing content, so the payload is wrapped in an array and followed by a sentinel holding
    its checksum. The sentinel is parsed as the second element only if the payload has no trailing content.
    """
    payload = column(payload)
    checksum = F.crc32(payload.cast("binary"))
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, {_SENTINEL_FIELD} bigint>>", _STRICT_JSON
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(
            (F.array_size(values) == 2)
            & (F.get(values, 1)[_SENTINEL_FIELD] == checksum),
            F.get(values, 0),
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


@reusable
def json_text(variant: ColumnOrName) -> Column:
    """Return the variant if it is a string, otherwise null. Any value casts to string, but only strings to binary."""
    return column(variant).try_cast("binary").cast("string")


@reusable
def json_number(variant: ColumnOrName) -> Column:
    """Return the variant as a double if it is a finite number, otherwise null."""
    is_number = F.substring(F.schema_of_variant(variant), 1, 6).isin(
        "DECIMA", "BIGINT", "DOUBLE"
    )
    return F.when(is_number, finite(column(variant).try_cast("double")))


def split_csv_line(line: ColumnOrName) -> Column:
    """Split an RFC 4180 line into raw cells, keeping quotes. An unclosed quote extends to the end of the line.

    ``from_csv`` reports neither the number of cells in a line nor whether its quotes were closed.
    """
    without_bom = F.ltrim(column(line), F.lit(_BYTE_ORDER_MARK))
    return F.regexp_extract_all(F.concat(F.lit(","), without_bom), F.lit(_CSV_CELL), 1)


def csv_text(cell: Column) -> Column:
    """Unquote and unescape a CSV cell. Return null if it is empty."""
    pattern = rf'(?s)\A{_QUOTED_PART}"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
    return F.when(~cell.isin("", '"', '""'), unquoted)


def has_unclosed_quote(cell: Column) -> Column:
    return cell.rlike(rf"\A{_QUOTED_PART}\z")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Return null for anything else, including blanks and ``NaN``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast("double")))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim, lowercase and NFC-normalise a name. Uses a pandas UDF because Spark has no Unicode normalisation."""

    @F.pandas_udf("string")
    def to_lower_nfc(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    return to_lower_nfc(F.trim(name))

"""Incremental order exports, which arrive as raw CSV lines containing new orders and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    all_of,
    alias_columns,
    or_default,
    with_expensive_columns,
)
from stormlane.functions.text import (
    split_csv_line,
    csv_text,
    has_unclosed_quote,
    parse_number,
)
from stormlane.functions.times import parse_iso
from stormlane.operators.versions import get_latest_per_key
from stormlane.sources.schemas import DELIVERIES, columns_of_type

HEADER_FIRST_FIELD = "id"
# Sort order that selects an order's current version: the latest line or, among exported rows, the most progressed.
VERSION_ORDER_COLUMNS = ("line_id", "delivered_at", "created_at", "order_status")

_PARSERS = {"timestamp_ntz": parse_iso, "double": parse_number}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into 18 typed columns and an ``is_clean`` flag, dropping headers and empty lines.

    A field that cannot be parsed as its type becomes null and sets ``is_clean`` to false. A wrong field count or
    an unclosed quote also sets it to false.
    """
    raw_fields = F.col("_cells")
    field_texts = {name: F.get("_texts", i) for i, name in enumerate(DELIVERIES)}
    parsed_fields = {
        name: _PARSERS[dtype](field_texts[name])
        for name, dtype in DELIVERIES.items()
        if dtype in _PARSERS
    }
    is_well_formed = (
        F.array_size(raw_fields) == len(DELIVERIES)
    ) & ~has_unclosed_quote(F.element_at(raw_fields, -1))
    has_valid_types = all_of(
        field_texts[name].isNull() | F.col(name).isNotNull() for name in parsed_fields
    )

    split_df = with_expensive_columns(
        lines_df.where(F.col("csv_line") != ""), _cells=split_csv_line("csv_line")
    )
    unquoted_df = with_expensive_columns(
        split_df, _texts=F.transform(raw_fields, csv_text), _is_whole=is_well_formed
    )
    typed_df = unquoted_df.where(
        or_default(field_texts["order_id"], "") != HEADER_FIRST_FIELD
    )
    # Parse one data type per step to keep each generated method small enough for the JVM to compile.
    for dtype in _PARSERS:
        typed_df = with_expensive_columns(
            typed_df,
            **{
                name: parsed_fields[name] for name in columns_of_type(DELIVERIES, dtype)
            },
        )
    output_columns = {
        name: F.col(name) if name in parsed_fields else text
        for name, text in field_texts.items()
    }
    return typed_df.select(
        *lines_df.columns,
        *alias_columns(output_columns),
        (F.col("_is_whole") & has_valid_types).alias("is_clean"),
    )


def to_order_versions(df: DataFrame) -> DataFrame:
    """Project exported rows or parsed lines onto the schema of the current orders table."""
    line_id = F.col("line_id") if "line_id" in df.columns else F.lit(None).cast("long")
    return df.select(*DELIVERIES, line_id.alias("line_id"))


def get_latest_orders(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each order with a non-null ``order_id``."""
    return get_latest_per_key(
        versions_df.where(F.col("order_id").isNotNull()),
        ["order_id"],
        VERSION_ORDER_COLUMNS,
    )

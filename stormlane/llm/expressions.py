"""Text and array column expressions shared by the operators. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName, with_expensive_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def nest_row_with_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct alongside the given columns to avoid column name collisions."""
    combined = F.struct(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return with_expensive_columns(
        df.select(combined.alias("both")), both=F.col("both")
    ).select("both.*")


def find_all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: ColumnOrName) -> Column:
    """Return the matches of ``WORD_PATTERN``. Splitting on one literal character is faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. cumulative sum or max) in log2(n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 0.5)).cast("int"))
        return F.when(
            F.size(array) > 1, F.aggregate(steps, array, scan_step)
        ).otherwise(array)

    return let(values, scan)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM as one JSON string and parsed once, during plan optimisation."""
    return F.from_json(F.lit(json.dumps(value)), data_type)

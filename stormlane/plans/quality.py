"""Data quality checks for the order export and the hourly feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    all_present,
    any_of,
    alias_columns,
    or_default,
    positive,
)
from stormlane.functions.geo import CITY_BBOX, RECEIVER_COORDS, SENDER_COORDS, Area
from stormlane.functions.times import DAY, from_epoch, period_number
from stormlane.operators.joins import lookup
from stormlane.plans.cleaning import ORDER_TIME_COLUMNS
from stormlane.plans.features import HOUR_KEY, settled_hours
from stormlane.scratch import materialize


def count_failed_order_checks(orders: DataFrame, bbox: Area = CITY_BBOX) -> DataFrame:
    """Count the cleaned orders that fail each data quality check."""
    created_at = F.col("created_at")
    delivered_at = F.col("delivered_at")
    row_checks = {
        **{
            f"null_{name}": F.col(name).isNull()
            for name in ("order_id", *ORDER_TIME_COLUMNS)
        },
        "null_coordinates": ~all_present(*SENDER_COORDS, *RECEIVER_COORDS),
        "outside_city": any_of(
            ~bbox.contains(coords) for coords in (SENDER_COORDS, RECEIVER_COORDS)
        ),
        "non_positive_duration": delivered_at <= created_at,
        "over_one_day": delivered_at > created_at + DAY,
        "bad_distance": positive("shipping_distance").isNull(),
    }
    count_exprs = {
        **{name: F.count_if(failed) for name, failed in row_checks.items()},
        "total_rows": F.count("*"),
    }
    row_count = F.col("count")
    duplicate_counts = _count_duplicate_id_versions(orders).agg(
        (
            F.sum(F.when(all_present("order_id"), row_count))
            - F.count_distinct("order_id")
        ).alias("repeated_order_id"),
        F.sum(row_count - 1).alias("repeated_row"),
    )
    all_counts = orders.agg(*alias_columns(count_exprs)).unionByName(
        duplicate_counts, allowMissingColumns=True
    )
    totals = all_counts.agg(
        *(or_default(F.max(name), 0).alias(name) for name in all_counts.columns)
    )
    by_check = totals.unpivot("total_rows", None, "check_name", "failed_rows")
    return by_check.select("check_name", "failed_rows", "total_rows")


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return order IDs with multiple rows. A ``version_count`` of 1 means exact duplicates; more means conflicts."""
    return (
        _count_duplicate_id_versions(orders.where(all_present("order_id")))
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.count_distinct("order_status").alias("status_count"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .where(F.col("row_count") > 1)
    )


def _count_duplicate_id_versions(orders: DataFrame) -> DataFrame:
    """Return the distinct rows, with their ``count``, of every possibly duplicated ID. Null is treated as an ID.

    Candidates are found by ID hash first, so only their few rows are shuffled with all columns.
    """
    hashed = orders.withColumn("id_hash", F.xxhash64("order_id"))
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().where(F.col("count") > 1).select("id_hash")
    )
    return (
        lookup(hashed, duplicate_hashes, ["id_hash"], "semi")
        .groupBy(*orders.columns)
        .count()
    )


def find_feed_gaps(feeds: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Return each feed's ranges of missing or conflicting hours, with the number of orders created in each range.

    Missing hours are never enumerated: a gap lies between two known hours, and its order count is the difference
    between running totals. The windows process one row per hour, so their size is bounded by the date range.
    """
    hour = F.col("hour")
    cumulative_orders = F.col("orders_so_far")
    hourly_counts = (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(period_number("created_at").alias("hour"))
        .count()
    )
    timeline = hourly_counts.withColumn("feed", F.explode(F.lit(list(feeds))))
    for name, feed in feeds.items():
        feed_hours = settled_hours(feed, "status").select(
            period_number(HOUR_KEY).alias("hour"), "status"
        )
        timeline = timeline.unionByName(
            feed_hours.withColumn("feed", F.lit(name)), allowMissingColumns=True
        )

    feed_window = Window.partitionBy("feed").orderBy("hour")
    known_hours = materialize(
        timeline.groupBy("feed", "hour")
        .agg(
            or_default(F.sum("count"), 0).alias("orders"),
            F.max("status").alias("status"),
        )
        .withColumn("orders_so_far", F.sum("orders").over(feed_window))
        .where(F.col("status").isNotNull()),
        "feed-hours",
    ).rows
    missing = known_hours.select(
        "feed",
        (F.lag(hour).over(feed_window) + 1).alias("first"),
        (hour - 1).alias("last"),
        (
            cumulative_orders
            - F.col("orders")
            - F.lag(cumulative_orders).over(feed_window)
        ).alias("order_count"),
        F.lit("missing").alias("problem"),
    ).where(F.col("first") <= F.col("last"))
    conflicting = (
        known_hours.where(F.col("status") == "conflict")
        .withColumn("run", hour - F.row_number().over(feed_window))
        .groupBy("feed", "run", F.col("status").alias("problem"))
        .agg(
            F.min(hour).alias("first"),
            F.max(hour).alias("last"),
            F.sum("orders").alias("order_count"),
        )
    )
    return missing.unionByName(conflicting.drop("run")).select(
        "feed",
        from_epoch("HOUR", "first").alias("first_hour"),
        "problem",
        from_epoch("HOUR", "last").alias("last_hour"),
        (F.col("last") - F.col("first") + 1).alias("hour_count"),
        "order_count",
    )

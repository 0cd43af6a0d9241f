"""ETA quotes posted by dispatch apps, before and after the weather adjustment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import all_of, all_present, finite
from stormlane.functions.delivery import has_plausible_duration
from stormlane.functions.statistics import root_mean_square
from stormlane.functions.times import minutes_between
from stormlane.operators.ordered import with_row_number
from stormlane.operators.versions import get_latest_per_key

POST_ORDER_COLUMNS = ("received_at", "post_id")
QUOTE_COLUMNS = {"original": "original_eta", "adaptive": "weather_adaptive_eta"}


def is_valid_post() -> Column:
    finite_checks = (
        finite(name).isNotNull() for name in ("distance", *QUOTE_COLUMNS.values())
    )
    return all_present("order_id", "current_context") & all_of(finite_checks)


def eta_change(adaptive_col: str, original_col: str) -> Column:
    """Return the adaptive ETA minus the original ETA in minutes, rounded to one decimal."""
    return F.round(F.col(adaptive_col) - F.col(original_col), 1)


def format_result_records(posts: DataFrame) -> DataFrame:
    """Format valid posts for display, with rounded ETAs and the weather adjustment."""
    return posts.where(is_valid_post()).select(
        "post_id",
        "received_at",
        "order_id",
        F.col("distance").alias("distance_km"),
        *(
            F.round(quote_col, 1).alias(f"{name}_eta_min")
            for name, quote_col in QUOTE_COLUMNS.items()
        ),
        eta_change(QUOTE_COLUMNS["adaptive"], QUOTE_COLUMNS["original"]).alias(
            "eta_change_min"
        ),
        "current_context",
    )


def newest_first() -> list[Column]:
    return [F.desc(name) for name in POST_ORDER_COLUMNS]


def with_recency(records: DataFrame) -> DataFrame:
    """Add a ``recency`` row number, starting at 1 for the newest record."""
    return with_row_number(records, newest_first(), "recency").select(
        "post_id", "recency", *records.drop("post_id").columns
    )


def current_quotes(posts: DataFrame) -> DataFrame:
    """Return each order's latest valid post, first adaptive ETA and valid post count. Supports out-of-order streams."""
    adaptive_eta = F.col(QUOTE_COLUMNS["adaptive"]).alias("adaptive_eta_min")
    latest_fields = ("post_id", "received_at", "current_context", "adaptive_eta_min")
    return (
        posts.where(is_valid_post())
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*POST_ORDER_COLUMNS, "current_context", adaptive_eta)).alias(
                "last"
            ),
            F.min(F.struct(*POST_ORDER_COLUMNS, adaptive_eta))[
                "adaptive_eta_min"
            ].alias("first_eta_min"),
            F.count("*").alias("post_count"),
        )
        .select(
            "order_id",
            *(f"last.{name}" for name in latest_fields),
            "first_eta_min",
            "post_count",
        )
    )


def compute_quote_accuracy(posts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each order's latest original and adaptive ETAs with its actual duration, aggregating errors by context."""
    valid_posts = posts.where(is_valid_post()).select(
        "order_id", *POST_ORDER_COLUMNS, "current_context", *QUOTE_COLUMNS.values()
    )
    actual_duration = F.col("actual_duration_min")
    durations = (
        deliveries.groupBy("order_id")
        .agg(
            F.max(minutes_between("created_at", "delivered_at")).alias(
                "actual_duration_min"
            )
        )
        .where(has_plausible_duration())
    )
    errors = {
        name: F.col(quote_col) - actual_duration
        for name, quote_col in QUOTE_COLUMNS.items()
    }
    return (
        get_latest_per_key(valid_posts, ["order_id"], POST_ORDER_COLUMNS)
        .join(durations, "order_id")
        .groupBy("current_context")
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.avg(F.abs(error)).alias(f"{name}_mae")
                for name, error in errors.items()
            ),
            *(
                root_mean_square(error).alias(f"{name}_rmse")
                for name, error in errors.items()
            ),
            *(
                F.count_if(error < 0).alias(f"{name}_missed")
                for name, error in errors.items()
            ),
        )
    )

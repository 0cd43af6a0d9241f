"""Tests for analyses on small inputs with hand-computed expected results."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from stormlane.operators.correlations import pairwise_correlations
from stormlane.queries import analyses, places, predictions, tables
from tests.support import (
    CENTRE,
    assert_same_rows,
    at,
    make_df,
    make_message,
    collect_rows,
    write_tables,
)


def make_trip(start, minutes, **fields):
    """Build a 2 km order with an expected delivery time one hour after its start."""
    times = {
        "delivered_at": start + (at(minutes) - at()),
        "expected_delivery_time": start + (at(60) - at()),
    }
    return {
        "created_at": start,
        **times,
        "service_type": "3h",
        "shipping_distance": 2000.0,
        **fields,
    }


def make_flood_report(time, location=CENTRE):
    return {
        "reported_at": str(time),
        "lat": location[0],
        "lng": location[1],
        "depth_cm": 30.0,
        "verified": True,
    }


def test_flood_delay_effect_controls_for_rush_hour(spark, tmp_path):
    # Floods add 10 minutes at any hour, but 3 in 4 flooded trips fall in rush hour, versus 1 in 4 dry trips.
    off_peak = [at(days=day) for day in (0, 1)]
    peak = [at(days=day, hours=5) for day in (0, 1)]
    trips = [
        *[make_trip(off_peak[0], 20)] * 3,
        make_trip(off_peak[1], 30),
        make_trip(peak[0], 56),
        *[make_trip(peak[1], 66)] * 3,
    ]
    floods = [
        {**make_flood_report(time), "flood_id": "f"} for time in (off_peak[1], peak[1])
    ]
    input_dir = write_tables(tmp_path, deliveries=trips, flood_reports=floods)
    (effect,) = collect_rows(analyses.flood_delay_effect(spark, input_dir))
    assert (
        effect["compared_orders"],
        effect["plain_extra_min"],
        effect["extra_min"],
    ) == (4, 28, 10)
    assert effect["extra_late_rate"] == 0.75


def test_driver_busy_time_merges_overlapping_trips(spark, tmp_path):
    spans = {"a": (0, 30), "b": (10, 30), "c": (50, 20)}
    trips = [
        make_trip(at(start), minutes, order_id=name, shipper="S")
        for name, (start, minutes) in spans.items()
    ]
    market = [{"observed_at": str(at()), "delivery_fee_avg_vnd": 20_000}]
    input_dir = write_tables(
        tmp_path, deliveries=[*trips, trips[0]], market_hours=market
    )
    (daily,) = collect_rows(analyses.driver_busy_time(spark, input_dir))
    assert (
        daily["stint_count"],
        daily["busy_min"],
        daily["trip_count"],
        daily["trip_min"],
    ) == (2, 60, 3, 80)
    assert (daily["orders_at_once"], daily["income_per_busy_min"]) == (
        pytest.approx(4 / 3),
        1000,
    )


def test_flood_chance_uses_rolling_rainfall(spark, tmp_path):
    # Hours 2 to 9 have a full three-hour window. The windows of hours 4 to 6 include the storm; 4 and 5 precede the flood.
    weather = [
        {"observed_at": at(hours=hour), "prcp": 30.0 * (hour == 4)}
        for hour in range(10)
    ]
    point = {"flood_point_id": "P", "latitude": CENTRE[0], "longitude": CENTRE[1]}
    input_dir = write_tables(
        tmp_path,
        weather_hours=weather,
        flood_points=[point],
        flood_reports=[make_flood_report(at(hours=6))] * 2,
    )
    chances_df = places.flood_chance_by_rain(spark, input_dir).select(
        "from_mm", "hour_count", "flood_chance"
    )
    assert sorted(map(tuple, chances_df.collect())) == [
        (0, 5, 0),
        (25, 3, pytest.approx(2 / 3)),
    ]


def test_drift_is_flagged_only_for_shifted_feature(spark, tmp_path):
    order = {
        "createdAt": at(),
        "serviceType": "3h",
        "distance_km": 20,
        "traffic_congestion_index": 5,
    }
    input_dir = write_tables(
        tmp_path,
        deliveries=[make_trip(at(), 30)] * 7,
        market_hours=[{"observed_at": str(at()), "traffic_congestion_index": 5.0}],
        order_messages=[make_message(msg_id, at(), order) for msg_id in range(7)],
    )
    # With additive smoothing of 0.5 in each of the six bins, two bins swap the proportions 0.75 and 0.05.
    drift_df = predictions.eta_input_drift(spark, input_dir).select(
        "input", "stability_index", "verdict"
    )
    expected = [
        ("shipping_km", pytest.approx(2 * 0.7 * math.log(15)), "drifted"),
        ("traffic_penalty", 0, "stable"),
    ]
    assert sorted(map(tuple, drift_df.collect())) == expected


def test_correlation_is_numerically_stable_with_large_means(spark):
    rng = random.Random(1)
    pairs = [(x, x + rng.gauss(0, 0.3)) for x in (rng.gauss(0, 1) for _ in range(500))]
    df = make_df(
        spark,
        {"a": "double", "b": "double"},
        ({"a": a + 1e9, "b": b - 1e7} for a, b in pairs),
    )
    assert pairwise_correlations(df, ["a", "b"]).first().correlation == pytest.approx(
        np.corrcoef(*zip(*pairs))[0, 1]
    )


def test_city_profiles_use_their_own_time_zone_and_bounds(spark, tmp_path):
    # DST ended in Adelaide at 16:30 UTC (03:00 back to 02:00), so 15:45 and 16:45 UTC were both 02:15 local time.
    first = datetime(2024, 4, 6, 15, 45)
    second = datetime(2024, 4, 6, 16, 45)
    input_dir = write_tables(
        tmp_path,
        deliveries=[make_trip(first, 90), make_trip(second, 30)],
        weather_hours=[
            {"observed_at": first, "prcp": 1.0},
            {"observed_at": second, "prcp": 2.0},
        ],
        market_hours=[{"observed_at": str(first), "traffic_congestion_index": 4.0}],
        flood_reports=[
            {**make_flood_report(first, location), "flood_id": "f"}
            for location in (CENTRE, (11.0, 106.7))
        ],
    )
    result_df = tables.city_profile_run(spark, input_dir)
    expected = [
        ("home", datetime(2024, 4, 6, 22), 1, 1, 90.0, 1.0, 4.0, 2),
        ("home", datetime(2024, 4, 6, 23), 1, 0, 30.0, 2.0, None, 0),
        ("trial", datetime(2024, 4, 7, 2), 2, 1, 60.0, None, 4.0, 1),
    ]
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])

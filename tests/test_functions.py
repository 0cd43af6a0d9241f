"""Tests for column expressions against hand-calculated values."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stormlane.functions import (
    columns,
    conditions,
    delivery,
    geo,
    statistics,
    text,
    times,
)
from tests.support import evaluate, make_df, metres, collect_rows


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_expressions_are_cached_only_for_identical_names_and_literals(spark):
    assert columns.or_default("x", 0) is columns.or_default("x", 0)
    assert columns.or_default("x", 0) is not columns.or_default("x", 0.0)
    assert columns.or_default(F.col("x"), 0) is not columns.or_default(F.col("x"), 0)


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, columns.finite("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_money_rounds_half_away_from_zero_without_floating_point_error(spark):
    product = columns.rounded_product("x", Decimal("1.1"), Decimal("1.5")).cast("long")
    assert_expression_results(
        spark,
        product,
        {10: 17, -10: -17, 25_010: 41_267, 2**60: 1902320482601297510, None: None},
        "bigint",
    )
    assert_expression_results(
        spark,
        delivery.fuel_cost_per_km("x"),
        {23_025: 461.0, 23_024: 460.0, None: None},
        "bigint",
    )


def test_parses_iso_timestamps(spark):
    timestamp = datetime(2025, 3, 9, 2, 30)
    valid = (
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T09:30:00+07:00",
        "2025-03-08T21:30:00-0500",
    )
    invalid = (
        "2025-03-09",
        "2025-03-09 02:30",
        "2025-02-30 00:00:00",
        " 2025-03-09 02:30:00",
        "now",
        "",
        None,
    )
    fractional = {"2025-03-09T02:30:00.25": timestamp.replace(microsecond=250_000)}
    assert_expression_results(
        spark,
        times.parse_iso("x"),
        dict.fromkeys(valid, timestamp) | dict.fromkeys(invalid) | fractional,
    )
    assert_expression_results(
        spark, times.parse_plain("x"), {valid[0]: timestamp, valid[1]: None}
    )


def test_hour_bucketing_ignores_session_daylight_saving(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 900_000)
    hour_starts = {
        in_dst_gap: datetime(2025, 3, 9, 2),
        before_epoch: datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_expression_results(
        spark, times.period_start("x"), hour_starts, "timestamp_ntz"
    )
    nearest_hours = {
        in_dst_gap: datetime(2025, 3, 9, 3),
        datetime(2025, 3, 9, 2, 29, 59): datetime(2025, 3, 9, 2),
    }
    assert_expression_results(
        spark, times.round_to_hour("x"), nearest_hours, "timestamp_ntz"
    )
    assert_expression_results(
        spark,
        times.instant_to_ntz(times.to_instant("x")),
        {in_dst_gap: in_dst_gap},
        "timestamp_ntz",
    )


def test_durations_ignore_fractional_seconds(spark):
    start = F.lit("2025-01-01 00:00:00.9").cast("timestamp_ntz")
    cases = {
        datetime(2025, 1, 1, 0, 0, 1): 0.02,
        datetime(2024, 12, 31, 23, 58, 20): -1.67,
        None: None,
    }
    assert_expression_results(
        spark, times.minutes_between(start, "x"), cases, "timestamp_ntz"
    )


def test_weather_labels_and_levels(spark):
    labels = {
        1: "Clear",
        9: "Heavy Rain",
        27: "Storm",
        0: "Unknown",
        28: "Unknown",
        -1: "Unknown",
        None: "Unknown",
    }
    assert_expression_results(spark, conditions.condition_label("x"), labels, "int")
    levels = {
        None: "no_rain",
        0.0: "no_rain",
        -1.0: "light",
        2.49: "light",
        2.5: "moderate",
        7.5: "heavy",
    }
    assert_expression_results(spark, conditions.rain_level("x"), levels, "double")
    assert_expression_results(
        spark,
        conditions.heavy_rain_flag("x", F.lit(1)),
        {5.0: 0, 5.01: 1, None: 0},
        "double",
    )
    assert_expression_results(
        spark,
        conditions.heavy_rain_flag(F.lit(0.0), "x"),
        {7: 1, 18: 1, 25: 0, None: 0},
        "int",
    )


def test_congestion_levels(spark):
    levels = {
        1.9: "free_flow",
        2.0: "normal",
        4.0: "congested",
        6.0: "heavy",
        8.0: "gridlock",
        None: "gridlock",
    }
    assert_expression_results(spark, conditions.congestion_level("x"), levels, "double")
    assert_expression_results(
        spark,
        conditions.congestion_level("x", unknown="unknown"),
        {None: "unknown"},
        "double",
    )


def test_peak_hours(spark):
    peak_flags = evaluate(spark, delivery.is_peak("x"), range(24), "int")
    assert [hour for hour in range(24) if peak_flags[hour]] == [7, 8, 9, 16, 17, 18, 19]


@pytest.mark.parametrize(
    ("hour", "labels"),
    [
        ({}, "NORMAL normal normal normal normal normal"),
        (
            {"prcp_mm": 1.0, "is_heavy_rain": 1},
            "NORMAL rain_only normal normal rain_only normal",
        ),
        (
            {"condition_label": "Thunderstorm"},
            "NORMAL normal rain_only normal normal normal",
        ),
        (
            {"has_flood": 1},
            "STRESS_Flood_Only flood_only flood_only normal flood_only normal",
        ),
        (
            {
                "prcp_mm": 10.5,
                "is_heavy_rain": 1,
                "has_flood": 1,
                "flood_avg_depth_cm": 4.0,
            },
            "CRITICAL_Rain_Flood rain_flood rain_flood flood_only flood_only rain",
        ),
    ],
)
def test_segment_policies(spark, hour, labels):
    flag_fields = dict.fromkeys(("is_heavy_rain", "has_flood"), "int")
    schema = {
        "prcp_mm": "double",
        "flood_avg_depth_cm": "double",
        "condition_label": "string",
        **flag_fields,
    }
    labelled_df = make_df(spark, schema, [hour]).select(
        *map(conditions.segment, conditions.SEGMENT_POLICIES)
    )
    assert list(labelled_df.first()) == labels.split()


def test_payload_must_be_single_json_object(spark):
    # The malformed payloads are synthetic test cases.
    valid = ('{"a": 1}', " {} \n", '{"a": "text", "b": [1, {"c": 2}]}')
    invalid = (
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "null",
        "",
    )
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys((*invalid, None), False)}
    assert_expression_results(
        spark, text.json_object("x", "a double").isNotNull(), cases
    )


def test_json_values_are_not_coerced_between_types(spark):
    string_cases = {
        '"7"': "7",
        '""': "",
        "7": None,
        "true": None,
        "null": None,
        '["a"]': None,
    }
    assert_expression_results(spark, text.json_text(F.parse_json("x")), string_cases)
    number_cases = {
        "7": 7.0,
        "2.5": 2.5,
        "1e3": 1000.0,
        "1e999": None,
        '"7"': None,
        "true": None,
        "null": None,
    }
    assert_expression_results(spark, text.json_number(F.parse_json("x")), number_cases)


def test_parses_numeric_strings(spark):
    invalid = dict.fromkeys((" 1", "1f", "NaN", "Infinity", "1e999", "0x10", "1,5"))
    assert_expression_results(
        spark,
        text.parse_number(F.col("x")),
        {"-1.5e2": -150.0, "+.5": 0.5, "3.": 3.0, **invalid},
    )


def test_normalizes_name_case_whitespace_and_unicode_form(spark):
    assert_expression_results(
        spark,
        text.normalize_name("x"),
        {" CẦU ": "cầu", "Ca\u0302\u0300u": "cầu", "Cau": "cau", None: None},
    )


def test_great_circle_and_chord_distances(spark):
    origin = geo.CoordinateColumns(F.lit(10.78), F.lit(106.7))
    destination = geo.CoordinateColumns("x", F.lit(106.7))
    expected = [0.0, pytest.approx(metres((10.78, 106.7), (10.79, 106.7)))]
    assert (
        evaluate(
            spark, geo.great_circle_m(origin, destination), [10.78, 10.79], "double"
        )
        == expected
    )
    chord_length = geo.straight_distance(geo.to_ecef(origin), geo.to_ecef(destination))
    assert (
        evaluate(spark, geo.chord_to_arc(chord_length), [10.78, 10.79], "double")
        == expected
    )


@pytest.mark.parametrize(
    ("north", "x", "y", "distance"), [(1, 30, 500, 30), (1, 30, -40, 50), (0, -3, 4, 5)]
)
def test_point_to_segment_distance(spark, north, x, y, distance):
    segment = geo.SegmentColumns()
    segment_cols = segment.between(
        geo.CoordinateColumns(F.lit(0.0), F.lit(0.0)),
        geo.CoordinateColumns(F.lit(north), F.lit(0.0)),
    )
    point_df = make_df(
        spark, {"x": "double", "y": "double"}, [{"x": x, "y": y}]
    ).withColumns(segment_cols)
    assert point_df.select(segment.distance_to(("x", "y"))).first()[0] == pytest.approx(
        distance
    )


def test_z_order_interleaves_bits(spark):
    assert_expression_results(
        spark,
        geo.z_order(F.col("x"), F.lit(0b10)),
        {0: 0b1000, 0b01: 0b1001, 0b111: 0b11101},
        "int",
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], None),
        ([(1, 2)], None),
        ([(0.1, 1), (0.1, 2), (0.1, 4)], None),
        ([(1, 6), (2, 4), (3, 2), (9, None)], -1),
    ],
)
def test_correlation_is_null_when_undefined(spark, pairs, expected):
    df = make_df(
        spark, {"a": "double", "b": "double"}, ({"a": a, "b": b} for a, b in pairs)
    )
    assert df.agg(statistics.correlation("a", "b")).first()[0] == pytest.approx(
        expected
    )


def test_wilson_interval(spark):
    lower, upper = statistics.wilson_interval("x", F.lit(10), 1.96)
    rates_df = make_df(spark, {"x": "double"}, [{"x": 0.0}, {"x": 0.5}, {"x": 1.0}])
    bounds = [
        tuple(row.values())
        for row in collect_rows(rates_df.select(F.round(lower, 4), F.round(upper, 4)))
    ]
    assert bounds == [(0.0, 0.2775), (0.2366, 0.7634), (0.7225, 1.0)]

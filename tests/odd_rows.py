"""Edge-case rows with boundary values and dirty data, covering about half a day from ``START_TIME``.

All data is synthetic, including the malformed strings. A third of the orders are duplicates of a single row.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.support import CENTRE, Rows, at, make_endpoints, to_local_time, make_message

HOURS = 14
FIRST_ID = 10**9

_NON_FINITE_VALUES = (None, math.nan, math.inf)
_SERVICE_TYPES = ("3h", "3h", "3h", "5h", "5h", "3H", " 5h", "van", None)
_BOUNDARY_COORDINATES = (
    (10.4, 106.3),
    (11.2, 107.1),
    (10.39, 106.7),
    (10.8, 107.11),
    (0.0, 0.0),
    (None, 106.7),
)
_TEXTS = (
    "12 Cầu Kho",
    "12 Ca\u0302\u0300u Kho",
    ' "Gate 2", rear ',
    "two\nlines",
    "a\r\nb",
    "back\\",
    "",
    "#7",
    None,
)
_MALFORMED_PAYLOADS = (
    None,
    "",
    "[]",
    "7",
    "null",
    '{"order_id": "cut',
    '{"lat": 10.78} trailing',
    "{}{}",
)
_RAIN_MM = (None, 0.0, 2.4, 2.5, 5.0, 5.01, 7.5, 10.0, 10.01, -1.0, math.nan, 0.0, 30.0)
_CONGESTION = (None, 0.0, 2.0, 4.0, 6.0, 8.0, 10.0, 11.5, 3.99, 5.0, 1.0, 7.0, 9.0)


def make_edge_case_tables() -> dict[str, Rows]:
    rng = random.Random(7)
    return {
        "deliveries": _make_deliveries(rng),
        "weather_hours": _make_weather_hours(),
        "market_hours": _make_market_hours(),
        "flood_reports": _make_flood_reports(rng),
        "flood_points": _make_flood_points(),
        "eta_posts": _make_eta_posts(rng),
        "order_messages": _make_order_messages(rng),
        "weather_messages": _make_weather_messages(rng),
        "flood_messages": _make_flood_messages(rng),
        "weather_polls": _make_weather_polls(),
    }


def _random_location(rng: random.Random) -> tuple:
    if rng.random() < 0.1:
        return rng.choice(_BOUNDARY_COORDINATES)
    return tuple(round(degrees + rng.uniform(-0.012, 0.012), 6) for degrees in CENTRE)


def _make_deliveries(rng: random.Random) -> Rows:
    def make_order(created_at: datetime | None) -> dict:
        duration_min = rng.choice(
            (
                None,
                0,
                -5,
                0.004,
                60,
                180,
                240,
                240.02,
                360,
                360.02,
                1440,
                1441,
                9000,
                95.5,
                130,
            )
        )
        return {
            "order_id": rng.choice((None, "", *(f"ODD{rng.randrange(150)}",) * 12)),
            "created_at": created_at,
            "delivered_at": (
                None
                if duration_min is None
                else (created_at or at()) + timedelta(minutes=duration_min)
            ),
            "expected_delivery_time": rng.choice(
                (None, *((created_at or at()) + timedelta(hours=3),) * 9)
            ),
            "order_status": rng.choice(
                ("success", "success", "cancelled", " Cancelled ", "returned", None)
            ),
            "receiver_address": rng.choice(_TEXTS),
            "shipping_distance": rng.choice(
                (*_NON_FINITE_VALUES, 0.0, -1.0, *(rng.uniform(300, 9000),) * 15)
            ),
            "shipper": rng.choice(
                ("FLEET001", "FLEET001", "fleet001", "D1", "D2", "", None)
            ),
            "weight": rng.choice((None, 0.5, 2.0, 7.5, 12.0)),
            "service_type": rng.choice(_SERVICE_TYPES),
            **make_endpoints(_random_location(rng), _random_location(rng)),
        }

    timestamps = [
        at(rng.randrange(HOURS * 6) * 10, microseconds=rng.choice((0, 0, -1, 999_999)))
        for _ in range(300)
    ]
    orders = [
        make_order(timestamp)
        for timestamp in (
            *timestamps,
            None,
            None,
            datetime(1969, 12, 31, 16, 59, 59, 500_000),
        )
    ]
    hot_key_fields = {
        "order_id": "HOT",
        "delivered_at": at(400),
        "service_type": "3h",
        "shipping_distance": 2500.0,
    }
    return (
        orders
        + [{**make_order(at(125)), **hot_key_fields, **make_endpoints(CENTRE, CENTRE)}]
        * 150
        + [{}]
    )


def _make_weather_hours() -> Rows:
    condition_codes = (None, 0, 7, 9, 25, 27, 28, 1, 17, 18, 23, 26, 8)
    rows = [
        {"observed_at": at(hours=hour), "prcp": rain_mm, "coco": code, "air_temp": 28.0}
        for hour, (rain_mm, code) in enumerate(zip(_RAIN_MM, condition_codes))
    ]
    revised_row = {**rows[3], "prcp": 9.0}
    unaligned_row = {**rows[11], "observed_at": at(20, hours=11)}
    return [*rows, rows[5], revised_row, unaligned_row, {"prcp": 3.0}]


def _make_market_hours() -> Rows:
    rows = [
        {
            "observed_at": str(at(hours=hour)),
            "traffic_congestion_index": congestion_index,
            "fuel_price_vnd_liter": (23_025, None, 24_975)[hour % 3],
            "delivery_fee_avg_vnd": (25_005, 0, 31_115, None, 18_001)[hour % 5],
            "freight_cost_index": (100.0125, 99.9, math.inf)[hour % 3],
            "active_delivery_vehicles": (0, 40, None, 75)[hour % 4],
            "avg_vehicle_speed_kmh": 22.0,
            "rain_flag": (0, 1, None)[hour % 3],
            "road_incidents": hour,
        }
        for hour, congestion_index in enumerate(_CONGESTION)
    ]
    raw_timestamps = (
        f"{at(hours=6).isoformat()}Z",
        str(at(29, hours=20)),
        str(at(30, hours=21)),
        "2025-02-30 00:00:00",
        None,
    )
    return [
        *rows,
        {**rows[9], "road_incidents": 0},
        *({**rows[6], "observed_at": timestamp} for timestamp in raw_timestamps),
    ]


def _make_flood_reports(rng: random.Random) -> Rows:
    def make_report(index: int) -> dict:
        reported_at = at(
            rng.randrange(6) * 10, hours=rng.choice((1, 2, 2, 5, 6, 8, 12))
        )
        raw_timestamps = (
            str(reported_at),
            str(reported_at),
            f"{reported_at.isoformat()}.25Z",
            f"{to_local_time(reported_at).isoformat()}+07:00",
        )
        return {
            "flood_id": rng.choice((None, *(f"ODD{index % 90}",) * 9)),
            "reported_at": rng.choice(
                (*raw_timestamps * 4, "yesterday", str(reported_at.date()), None)
            ),
            "street": rng.choice(
                ("Cầu Kho", " CẦU KHO", "Ca\u0302\u0300u Kho", "Cau Kho", None)
            ),
            "district": rng.choice(("Quay", "quay ", None)),
            **dict(zip(("lat", "lng"), _random_location(rng))),
            "depth_cm": rng.choice(
                (
                    *_NON_FINITE_VALUES,
                    0.0,
                    -3.0,
                    20.0,
                    *(round(rng.uniform(1, 70), 1),) * 9,
                )
            ),
            "duration_min": rng.choice((None, 0, -10, 10, 10, 20, 60, 3000)),
            "rainfall_trigger_mm": rng.choice((None, 12.5, math.nan)),
            "report_source": rng.choice(("iot", "station", "IOT", "citizen", None)),
            "verified": rng.choice((True, True, False, None)),
        }

    reports = [make_report(index) for index in range(160)]
    return reports + reports[:30]


def _make_flood_points() -> Rows:
    shared_fields = {
        "street_name": "Cầu Kho",
        "latitude": CENTRE[0],
        "longitude": CENTRE[1],
        "nominal_severity": "high",
    }
    return [
        {**shared_fields, "flood_point_id": name, "district": name}
        for name in ("odd", "ODD")
    ]


def _make_eta_posts(rng: random.Random) -> Rows:
    return [
        {
            "post_id": FIRST_ID + index,
            "received_at": at(rng.randrange(20)),
            "order_id": rng.choice(
                (None, "HOT", "HOT", f"ODD{index % 40}", f"ODD{index % 40}")
            ),
            "distance": rng.choice((None, *(3.0,) * 9)),
            "original_eta": rng.choice((math.nan, *(rng.randrange(300) + 0.04,) * 9)),
            "weather_adaptive_eta": rng.choice(
                (math.inf, *(rng.randrange(300) + 0.06,) * 9)
            ),
            "current_context": rng.choice(("normal", "rain", "Rain", None)),
        }
        for index in range(120)
    ]


def _random_message_times(rng: random.Random) -> tuple[datetime, object]:
    """Return a random arrival time and the payload's raw event time, which may be invalid."""
    event_time = at(rng.randrange(HOURS * 6) * 5, microseconds=rng.choice((0, 0, 0, 1)))
    delay = timedelta(
        seconds=rng.choice((0, 1, 30, 300, 599, 600, 600, 600.000001, 7200, -1))
    )
    raw_event_times = (
        event_time,
        str(event_time),
        f"{to_local_time(event_time).isoformat()}+07:00",
    )
    return event_time + delay, rng.choice(
        (*raw_event_times * 6, "soon", None, 1741456800)
    )


def _with_duplicates_and_malformed(messages: list[tuple[datetime, dict]]) -> Rows:
    malformed = [
        (at(30 * index), payload) for index, payload in enumerate(_MALFORMED_PAYLOADS)
    ]
    return [
        make_message(FIRST_ID + index, *message)
        for index, message in enumerate(messages + messages[:10] + malformed)
    ]


def _make_order_messages(rng: random.Random) -> Rows:
    def make_order() -> tuple[datetime, dict]:
        received_at, raw_event_time = _random_message_times(rng)
        fields = {
            "order_id": rng.choice(
                (None, 17, "HOT", "HOT", *(f"LIVE{rng.randrange(150)}",) * 8)
            ),
            "createdAt": raw_event_time,
            "serviceType": rng.choice((*_SERVICE_TYPES, 3)),
            "distance_km": rng.choice(
                (None, "4.5", True, 0, *(round(rng.uniform(0.5, 20), 2),) * 12)
            ),
            "traffic_congestion_index": rng.choice((*_CONGESTION, [5])),
            "weight": rng.choice((1, 2.5, {"kg": 2})),
            "note": {"order_id": "nested"},
            **make_endpoints(_random_location(rng), _random_location(rng)),
        }
        return received_at, {
            name: value for name, value in fields.items() if rng.random() > 0.03
        }

    rows = _with_duplicates_and_malformed([make_order() for _ in range(240)])
    for row, file_name in zip(
        rows, ("Order_1.json", "order_2.json.part", "notes.json")
    ):
        row["file_name"] = file_name
    return rows


def _make_weather_messages(rng: random.Random) -> Rows:
    def make_reading() -> tuple[datetime, dict]:
        received_at, raw_event_time = _random_message_times(rng)
        variant_fields = rng.choice(
            (
                {"coco_code": 61},
                {"coco_code": "61"},
                {"wspd_kmh": 12, "condition_label": "Rain"},
            )
        )
        rain_mm = rng.choice((None, "heavy", 0, 0.0, 5, 5.01, 10, 10.01, 25.5))
        return received_at, {
            "timestamp": raw_event_time,
            "prcp_mm": rain_mm,
            "temp": rng.choice((None, 27.5, 31)),
            **variant_fields,
        }

    return _with_duplicates_and_malformed([make_reading() for _ in range(90)])


def _make_flood_messages(rng: random.Random) -> Rows:
    def make_reading() -> tuple[datetime, dict]:
        depth_cm = rng.choice(
            (None, "30", 0, -2, 20, *(round(rng.uniform(1, 60), 1),) * 6)
        )
        return at(rng.randrange(40) * 5), {
            **dict(zip(("lat", "lng"), _random_location(rng))),
            "depth_cm": depth_cm,
        }

    return _with_duplicates_and_malformed([make_reading() for _ in range(150)])


def _make_weather_polls() -> Rows:
    current_hour = "2025-03-09T02:00"
    previous_hour = "2025-03-09T01:00"
    current_weather = {"temperature": 27.46, "weathercode": 61.9}
    hourly_series = (
        ([previous_hour, current_hour], [1, 2.346]),
        ([current_hour, current_hour], [3, 4]),
        ([previous_hour], [9]),
        ([], []),
        ([previous_hour, current_hour], [1]),
        ([None, current_hour], [1, None]),
        ([current_hour], ["2"]),
        (current_hour, [2]),
        ([current_hour], None),
    )
    responses = [
        {
            "current_weather": current_weather,
            "hourly": {"time": times, "precipitation": rain_mm},
        }
        for times, rain_mm in hourly_series
    ]
    responses += [
        {**responses[0], "current_weather": invalid_weather}
        for invalid_weather in (None, {**current_weather, "temperature": "27"})
    ]
    payloads = (
        make_message(0, at(), response)["payload"]
        for response in (*responses, {"error": True}, *_MALFORMED_PAYLOADS)
    )
    return [
        {"poll_id": FIRST_ID + index, "polled_at": at(90), "payload": payload}
        for index, payload in enumerate(payloads)
    ]

"""Tests for the streaming services: model-based outputs, state eviction and failure recovery."""

import json
import threading
import time
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stormlane.models.eta import EtaModels
from stormlane.plans.history import History
from stormlane.plans.roads import RoadNetwork
from stormlane.queries import replays
from stormlane.queries.groundwork import saved_eta_models
from stormlane.session import overridden
from stormlane.sources.schemas import MESSAGES
from stormlane.sources.topics import FolderTopic, read_payloads
from stormlane.streaming import dispatch, eta, messages, orders, pricing
from stormlane.streaming.replay import Replay
from stormlane.streaming.service import Service
from tests.support import (
    STUB_MODELS,
    assert_same_rows,
    at,
    make_endpoints,
    make_df,
    to_local_time,
    make_message,
    collect_rows,
    run_named_sql,
    write_tables,
)


def order(msg_id, minute, order_id="A", **fields):
    payload = {
        "serviceType": "3h",
        "distance_km": 2,
        "traffic_congestion_index": 5,
        **fields,
    }
    return make_message(
        msg_id, at(minute), {"order_id": order_id, "createdAt": at(minute), **payload}
    )


def make_weather_message(msg_id, minute, prcp_mm=0):
    return make_message(
        msg_id, at(minute), {"timestamp": at(minute), "prcp_mm": prcp_mm}
    )


@pytest.fixture(scope="module")
def predict(spark, live_tables):
    trained_models = EtaModels.load(spark, saved_eta_models(spark, live_tables)).trained
    models = {
        (model.service_type, model.context_segment): model for model in trained_models
    }

    def predict_eta_minutes(order_row, depth_cm=None):
        model = models.get(
            (order_row["service_type"], "flood_only" if depth_cm else "normal")
        )
        is_peak = to_local_time(order_row["event_time"]).hour in (
            7,
            8,
            9,
            16,
            17,
            18,
            19,
        )
        flood_features = (0.7 * depth_cm, is_peak) if depth_cm else (0, 0)
        features = (
            order_row["distance_km"],
            order_row["traffic_congestion_index"] ** 2,
            *flood_features,
            is_peak,
        )
        return model and model.intercept + sum(
            weight * x for weight, x in zip(model.coefficients, features)
        )

    return predict_eta_minutes


@pytest.fixture(scope="module")
def scorable(live_tables):
    return {
        row["msg_id"]: row
        for row in run_named_sql(live_tables, "parse_order_messages")
        if row["service_type"] in ("3h", "5h")
        and None not in (row["distance_km"], row["traffic_congestion_index"])
    }


def test_eta_stream_matches_model_predictions(spark, live_tables, predict, scorable):
    columns = (
        "order_msg_id",
        "weather_msg_id",
        "order_id",
        "service_type",
        "shipping_km",
    )
    expected = [
        {
            **{name: row[name] for name in columns},
            "eta_min": predict(order_row),
            "context": row["context"],
        }
        for row in run_named_sql(live_tables, "order_weather_join_stream")
        if (order_row := scorable.get(row["order_msg_id"]))
    ]
    assert_same_rows(replays.eta_stream(spark, live_tables, portions=4), expected)


def test_flood_aware_eta_stream_matches_model_predictions(
    spark, live_tables, predict, scorable
):
    depths = {
        row["msg_id"]: row["max_depth_cm"]
        for row in run_named_sql(live_tables, "order_flood_proximity_stream")
    }

    def build_quote(order_row, context):
        depth = depths[order_row["msg_id"]]
        dry_eta = predict(order_row)
        flood_eta = depth and predict(order_row, depth)
        return {
            "order_id": order_row["order_id"],
            "service_type": order_row["service_type"],
            "weather_context": context,
            "max_depth_cm": depth,
            "model_segment": "flood_only" if flood_eta else "normal",
            "original_eta_min": dry_eta,
            "adaptive_eta_min": flood_eta or dry_eta,
            "eta_change_min": round((flood_eta or dry_eta) - dry_eta, 1),
        }

    matches = run_named_sql(live_tables, "order_nearest_weather_stream")
    expected = [
        build_quote(order_row, row["context"])
        for row in matches
        if (order_row := scorable.get(row["order_msg_id"]))
    ]
    assert {row["model_segment"] for row in expected} == {"normal", "flood_only"}
    assert_same_rows(
        replays.flood_aware_eta_stream(spark, live_tables, portions=2), expected
    )


def test_dispatch_advice_covers_every_order_at_its_dynamic_price(spark, live_tables):
    prices = run_named_sql(live_tables, "dynamic_pricing_stream")
    advice_df = replays.dispatch_advice_stream(spark, live_tables)
    assert Counter(
        map(tuple, advice_df.select("order_id", "price_vnd").collect())
    ) == Counter((row["order_id"], row["price_vnd"]) for row in prices)
    assert advice_df.where("route_m < shortest_m OR driver_bonus_vnd < 0").isEmpty()


@pytest.mark.parametrize("portions", [1, 3])
def test_dispatch_advice_is_revised_when_flood_or_rain_starts_or_ends(
    spark, tmp_path, portions
):
    west = (10.78, 106.70)
    middle = (10.78, 106.72)
    east = (10.78, 106.74)
    north = (10.80, 106.72)
    segments = [
        (west, middle, 2000),
        (middle, east, 2000),
        (west, north, 9000),
        (north, east, 11_000),
    ]
    segment_columns = ("from_lat", "from_lng", "to_lat", "to_lng", "length_m")
    input_dir = write_tables(
        tmp_path,
        road_segments=[
            dict(zip(segment_columns, (*a, *b, length))) for a, b, length in segments
        ],
        market_hours=[{"observed_at": str(at()), "delivery_fee_avg_vnd": 20_000}],
        order_messages=[
            order(1, 5, serviceType="5h", distance_km=4, **make_endpoints(west, east)),
            order(2, 100),
        ],
        weather_messages=[
            make_weather_message(1, 5),
            make_weather_message(2, 133, 12),
            make_weather_message(3, 137),
            make_weather_message(4, 400, 12),
        ],
        flood_messages=[
            make_message(
                1, at(23), {"lat": middle[0], "lng": middle[1], "depth_cm": 40}
            )
        ],
    )
    history = History(spark, input_dir)
    topic = FolderTopic(spark, f"{tmp_path}/advice")
    replay = Replay(history.raw, portions)
    current_advice = dispatch.add_dispatch_advice(
        replay.service,
        orders.add_order_deduplication(
            replay.service, messages.decode_orders(replay.feed("order_messages"))
        ),
        messages.decode_weather(replay.feed("weather_messages")),
        messages.decode_water_levels(replay.feed("flood_messages")),
        STUB_MODELS,
        pricing.compute_base_fees(history.market),
        RoadNetwork(history.raw.read("road_segments")),
        topic,
    )
    replay.play()

    columns = (
        "revision",
        "advised_at",
        "route_m",
        "route_junctions",
        "eta_min",
        "price_vnd",
        "driver_bonus_vnd",
    )
    published_df = read_payloads(topic, dispatch.ADVICE_SCHEMA).orderBy("revision")
    assert [
        tuple(row.values()) for row in collect_rows(published_df.select(*columns))
    ] == [
        (1, at(5), 4000, [1, 2, 3], 50.0, 22_000, 0),
        (2, at(30), 20_000, [1, 4, 3], 130.0, 22_000, 32_000),
        (3, at(50), 4000, [1, 2, 3], 50.0, 22_000, 0),
        (4, at(140), 4000, [1, 2, 3], 50.0, 22_000, 10_000),
        (5, at(160), 4000, [1, 2, 3], 50.0, 22_000, 0),
    ]
    assert_same_rows(
        current_advice.read(published_df.columns), published_df.where("revision = 5")
    )


class FakeTopics:
    """Two input topics and an output topic that can be set to fail immediately after its next write."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.fails = False
        self.orders, self.weather, self.output = (
            FolderTopic(spark, f"{folder}/topic{n}") for n in range(3)
        )

    def arrive(self, minute, orders=(), weather=()):
        for topic, rows in ((self.orders, orders), (self.weather, weather)):
            topic.publish(
                make_df(self.spark, MESSAGES, [*rows, {"received_at": at(minute)}]),
                str(minute),
            )

    def publish(self, df, label):
        self.output.publish(df, label)
        if self.fails:
            self.fails = False
            raise OSError("The connection broke after the write.")

    def service(self, add_steps, **settings):
        service = Service(self.spark, f"{self.folder}/service", salts=2, **settings)
        orders_df = messages.decode_orders(
            service.receive("orders", self.orders.subscribe())
        )
        add_steps(
            service,
            orders_df,
            messages.decode_weather(
                service.receive("weather", self.weather.subscribe())
            ),
        )
        return service

    def scoring(self):
        return self.service(
            lambda *inputs: eta.add_eta_predictions(*inputs, STUB_MODELS, self)
        )

    def state(self, step, **options):
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(f"{self.folder}/service/checkpoints/{step}")
        )

    def published(self):
        return [
            json.loads(row.payload)
            for row in self.output.read().orderBy("msg_id").collect()
        ]


@pytest.fixture
def feeds(spark, tmp_path):
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield FakeTopics(spark, tmp_path)


def test_batch_retried_after_write_is_not_published_twice(feeds):
    feeds.arrive(1, [order(1, 0)], [make_weather_message(1, 0, prcp_mm=11)])
    feeds.fails = True
    with pytest.raises(StreamingQueryException, match="connection broke"):
        feeds.scoring().run(threading.Event(), "0 seconds")
    feeds.arrive(9, [order(2, 8, "B")])
    feeds.scoring().catch_up()
    quote = {
        "serviceType": "3h",
        "shipping_km": 2.0,
        "eta_min": 40.0,
        "context": "rain",
    }
    assert feeds.published() == [{"order_id": "A", **quote}, {"order_id": "B", **quote}]


def test_running_service_publishes_and_stops_on_request(spark, feeds):
    stop_event = threading.Event()
    service_thread = threading.Thread(
        target=feeds.scoring().run, args=(stop_event, "0 seconds")
    )
    service_thread.start()
    try:
        feeds.arrive(1, [order(1, 0)], [make_weather_message(1, 0)])
        deadline = time.monotonic() + 60
        while not feeds.published() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        stop_event.set()
        service_thread.join()
    assert len(feeds.published()) == 1 and not spark.streams.active


def test_stream_join_evicts_expired_state(feeds):
    def run_and_check_state():
        feeds.scoring().catch_up()
        return [
            not feeds.state("arrival_times", joinSide=side).isEmpty()
            for side in ("left", "right")
        ]

    feeds.arrive(60, [order(1, 0)], [make_weather_message(1, 0)])
    assert run_and_check_state() == [True, True]
    feeds.arrive(61)
    assert run_and_check_state() == [False, False]


def test_closest_weather_waits_for_late_reading_then_clears_state(feeds):
    output_tables = []

    def run_and_get_weather_ids():
        feeds.service(
            lambda *inputs: output_tables.append(orders.add_closest_weather(*inputs))
        ).catch_up()
        return output_tables[-1].read().agg(F.collect_list("weather_msg_id")).first()[0]

    feeds.arrive(27, [order(1, 9)], [make_weather_message(1, -1)])
    assert run_and_get_weather_ids() == []
    feeds.arrive(60, weather=[{**make_weather_message(2, 18), "received_at": at(28)}])
    assert run_and_get_weather_ids() == [2]
    assert feeds.state("closest_weather").isEmpty()


def build_closest_weather_service(feeds, **settings):
    """Return a service that emits one row per order with its closest weather reading, and its output table."""
    output_tables = []

    def add_steps(service, orders_df, weather):
        output_tables.append(
            orders.add_closest_weather(
                service, orders.add_order_deduplication(service, orders_df), weather
            )
        )

    return feeds.service(add_steps, **settings), output_tables[0]


def test_orders_are_deduplicated_across_batches(feeds):
    # Each order's first message arrives one batch after its second. The timestamps tie for A and are 30s apart for B.
    batches = [
        [order(2, 5), order(4, 5, "B")],
        [order(1, 5), order(9, 4.5, "B")],
        [order(0, 8), order(5, 600, "C")],
    ]
    for batch_id, batch in enumerate(batches):
        feeds.orders.publish(make_df(feeds.spark, MESSAGES, batch), str(batch_id))
        service, table = build_closest_weather_service(feeds)
        service.catch_up()
    assert sorted(
        map(tuple, table.read().select("order_id", "order_msg_id").collect())
    ) == [("A", 1), ("B", 9)]


@pytest.mark.parametrize(("slack", "overdue"), [(1, [2]), (5, [])])
def test_message_beyond_allowed_lateness_is_quarantined_and_counted(
    feeds, caplog, slack, overdue
):
    for batch_id, batch in enumerate(
        [[order(1, 10)], [order(2, 7, "B"), order(3, 600, "C")]]
    ):
        feeds.orders.publish(make_df(feeds.spark, MESSAGES, batch), str(batch_id))
        service, table = build_closest_weather_service(
            feeds, slack=timedelta(minutes=slack)
        )
        service.catch_up()
    assert [
        row.msg_id for row in service.inbox.feeds["orders"].overdue.read().collect()
    ] == overdue
    assert sorted(row.order_msg_id for row in table.read().collect()) == sorted(
        {1, 2} - set(overdue)
    )
    assert ("1 messages came too far out of order" in caplog.text) == bool(overdue)


def test_running_service_makes_progress_when_all_feeds_are_idle(feeds):
    feeds.orders.publish(make_df(feeds.spark, MESSAGES, [order(1, 0)]), "only")
    (service, table), stop_event = (
        build_closest_weather_service(feeds),
        threading.Event(),
    )
    service_thread = threading.Thread(target=service.run, args=(stop_event, "1 second"))
    service_thread.start()
    try:
        deadline = time.monotonic() + 120
        while table.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(1)
            # Simulate ten minutes of idle time for each second of the test.
            for feed in service.inbox.feeds.values():
                feed.last_heard -= 600
    finally:
        stop_event.set()
        service_thread.join()
    assert [row.order_id for row in table.read().collect()] == ["A"]

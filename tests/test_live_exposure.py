"""Tests for streaming order services when flood sightings exceed the broadcast limit. All messages are synthetic."""

import functools
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stormlane.models.eta import EtaModels
from stormlane.queries import replays
from stormlane.scratch import BROADCAST_BYTES_SETTING
from stormlane.session import overridden
from stormlane.streaming.orders import OrderContextBatch
from stormlane.streaming.replay import Replay
from tests.support import (
    CENTRE,
    STUB_MODELS,
    at,
    make_endpoints,
    make_message,
    collect_rows,
    write_tables,
)


@pytest.fixture
def in_a_storm(spark, tmp_path, monkeypatch, capsys):
    """Provide a service runner that returns output rows keyed by order ID and the shuffle count of each flood join."""
    common_fields = {
        "createdAt": at(5),
        "serviceType": "3h",
        "distance_km": 4,
        "traffic_congestion_index": 1,
    }
    locations = {"wet": CENTRE, "dry": (11.0, 107.0)}
    orders = [
        {"order_id": order_id, **common_fields, **make_endpoints(point, point)}
        for order_id, point in locations.items()
    ]
    sightings = [
        {"lat": CENTRE[0] + n / 1e5, "lng": CENTRE[1], "depth_cm": n}
        for n in range(1, 301)
    ]
    raw_dir = write_tables(
        tmp_path,
        order_messages=[
            make_message(n, at(5), order) for n, order in enumerate(orders)
        ],
        flood_messages=[
            make_message(n, at(seconds=n), sighting)
            for n, sighting in enumerate(sightings)
        ],
    )
    original_with_water = OrderContextBatch.with_water
    shuffle_counts = []

    def spy_with_water(batch, orders_df):
        matched_df = original_with_water(batch, orders_df)
        matched_df.explain("formatted")
        shuffle_counts.append(
            len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        )
        return matched_df

    def run_service(service):
        with overridden(
            spark,
            {BROADCAST_BYTES_SETTING: 5000, "spark.sql.autoBroadcastJoinThreshold": -1},
        ):
            return {
                row["order_id"]: row for row in collect_rows(service(spark, raw_dir))
            }, shuffle_counts

    monkeypatch.setattr(OrderContextBatch, "with_water", spy_with_water)
    return run_service


def test_proximity_shuffles_orders_and_sightings_once(in_a_storm):
    orders, shuffle_counts = in_a_storm(replays.order_flood_proximity_stream)
    assert {order_id: row["sighting_count"] for order_id, row in orders.items()} == {
        "wet": 300,
        "dry": 0,
    }
    assert shuffle_counts == [1]


def test_quotes_shuffle_orders_and_sightings_once(in_a_storm, monkeypatch):
    monkeypatch.setattr(replays, "saved_eta_models", lambda *_: "")
    monkeypatch.setattr(EtaModels, "load", lambda *_: STUB_MODELS)
    quotes, shuffle_counts = in_a_storm(replays.flood_aware_eta_stream)
    actual = {
        order_id: (row["max_depth_cm"], row["adaptive_eta_min"])
        for order_id, row in quotes.items()
    }
    assert actual == {"wet": (300, 50), "dry": (None, 50)}
    assert shuffle_counts == [1]


def test_alerts_shuffle_orders_and_sightings_once(in_a_storm):
    alerts, shuffle_counts = in_a_storm(replays.risk_alerts_stream)
    assert {
        order_id: (row["reason"], row["max_depth_cm"])
        for order_id, row in alerts.items()
    } == {"wet": ("flood", 300)}
    assert shuffle_counts == [1]


@pytest.fixture
def in_two_portions(in_a_storm, monkeypatch, capsys):
    """Provide a service runner that returns output rows, on-disk copies per message and extra shuffled columns."""
    original_with_water = OrderContextBatch.with_water
    original_play = Replay.play
    extra_columns = set()
    message_counts = []

    def spy_with_water(batch, orders_df):
        matched_df = original_with_water(batch, orders_df)
        matched_df.explain("formatted")
        (shuffle_input,) = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
        )
        extra_columns.update(
            set(re.findall(r"\b([a-z]\w*)#", shuffle_input)) - set(orders_df.columns)
        )
        return matched_df

    def spy_play(replay):
        original_play(replay)
        root_dir = Path(replay.service.folder.path).parent
        files = [
            file
            for feed in replay.service.inbox.feeds
            for file in root_dir.glob(f"**/{feed}/**/*.parquet")
        ]
        message_counts.extend(
            len(pq.ParquetFile(file).read()["msg_id"].drop_null()) for file in files
        )

    def run_service(service):
        rows, _ = in_a_storm(functools.partial(service, portions=2))
        return rows, sum(message_counts) / 302, extra_columns

    monkeypatch.setattr(OrderContextBatch, "with_water", spy_with_water)
    monkeypatch.setattr(Replay, "play", spy_play)
    return run_service


def test_proximity_stores_messages_once_and_shuffles_no_extra_columns(in_two_portions):
    orders, copies_per_message, extra_columns = in_two_portions(
        replays.order_flood_proximity_stream
    )
    assert {order_id: row["sighting_count"] for order_id, row in orders.items()} == {
        "wet": 300,
        "dry": 0,
    }
    assert (copies_per_message, extra_columns) == (1, set())


def test_quotes_store_messages_once_and_shuffle_no_extra_columns(
    in_two_portions, monkeypatch
):
    monkeypatch.setattr(replays, "saved_eta_models", lambda *_: "")
    monkeypatch.setattr(EtaModels, "load", lambda *_: STUB_MODELS)
    quotes, copies_per_message, extra_columns = in_two_portions(
        replays.flood_aware_eta_stream
    )
    assert {order_id: row["max_depth_cm"] for order_id, row in quotes.items()} == {
        "wet": 300,
        "dry": None,
    }
    assert (copies_per_message, extra_columns) == (1, set())


def test_alerts_store_messages_once_and_shuffle_no_extra_columns(in_two_portions):
    alerts, copies_per_message, extra_columns = in_two_portions(
        replays.risk_alerts_stream
    )
    assert {
        order_id: (row["reason"], row["max_depth_cm"])
        for order_id, row in alerts.items()
    } == {"wet": ("flood", 300)}
    assert (copies_per_message, extra_columns) == (1, set())

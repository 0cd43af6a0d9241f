"""Tests for flood proximity searches, using an hour of data dense enough to build multi-level ball trees."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stormlane import queries
from stormlane.operators.ball_tree import ROWS_PER_TASK_SETTING
from stormlane.scratch import BROADCAST_BYTES_SETTING
from stormlane.session import overridden
from tests.support import CENTRE, at, make_endpoints, make_message, write_tables


@pytest.fixture(scope="module")
def busy_hour(tmp_path_factory):
    rng = random.Random(11)

    def random_point(stddev):
        return tuple(round(rng.gauss(degrees, stddev), 5) for degrees in CENTRE)

    def random_flood():
        return {
            **dict(zip(("lat", "lng"), random_point(0.006))),
            "depth_cm": float(rng.randrange(15, 90)),
        }

    minutes = [rng.uniform(0, 60) for _ in range(2500)]
    reports = [
        {
            **random_flood(),
            "reported_at": str(at(int(minute))),
            "duration_min": rng.randrange(25),
            "verified": True,
        }
        for minute in minutes
    ]
    trips = [
        (
            at(rng.uniform(-20, 80)),
            make_endpoints(random_point(0.015), random_point(0.015)),
        )
        for _ in range(150)
    ]
    trips += [
        (at(5), make_endpoints(CENTRE, (0.0, 0.0))),
        (at(5), make_endpoints((None, None), (None, None))),
        *trips[:1] * 70,
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy-hour"),
        flood_reports=reports + reports[:1] * 800,
        deliveries=[
            {"created_at": time, "delivered_at": time + (at(9) - at()), **endpoints}
            for time, endpoints in trips
        ],
        flood_messages=[
            make_message(msg_id, at(minute / 3), random_flood())
            for msg_id, minute in enumerate(minutes)
        ],
        order_messages=[
            make_message(n, time, {"createdAt": time, **endpoints})
            for n, (time, endpoints) in enumerate(trips)
        ],
    )


@pytest.fixture
def too_much_water_to_broadcast(spark):
    with overridden(
        spark,
        {BROADCAST_BYTES_SETTING: 5000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield


def get_plan_operators(df, capsys):
    df.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)


def test_shuffles_trips_once_when_floods_exceed_broadcast_limit(
    spark, busy_hour, too_much_water_to_broadcast, capsys
):
    assert (
        get_plan_operators(
            queries.catalog()["active_flood_on_route"](spark, busy_hour), capsys
        ).count("Exchange")
        == 1
    )


def test_partition_size_stays_bounded_with_many_orders(spark, tmp_path):
    orders = [
        {"order_id": str(n), "created_at": at(5), **make_endpoints(CENTRE, CENTRE)}
        for n in range(3000)
    ]
    report = {
        "reported_at": str(at()),
        "lat": CENTRE[0],
        "lng": CENTRE[1],
        "verified": True,
    }
    raw_dir = write_tables(tmp_path, deliveries=orders, flood_reports=[report])
    with overridden(spark, {ROWS_PER_TASK_SETTING: 200}):
        exposure_df = queries.catalog()["flood_exposure"](spark, raw_dir)
    with_task_df = exposure_df.select(
        F.spark_partition_id().alias("task"), "report_count", "max_depth_cm"
    )
    task_counts = with_task_df.groupBy(*with_task_df.columns).count().collect()
    assert {(row.report_count, row.max_depth_cm) for row in task_counts} == {(1, None)}
    assert (
        sum(row["count"] for row in task_counts) == 3000
        and max(row["count"] for row in task_counts) < 300
    )

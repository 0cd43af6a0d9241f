"""Tests of batch outputs that have no reference SQL query, against brute-force results."""

import csv
import itertools
import math
import random
from collections import defaultdict
from datetime import datetime

import pytest

from stormlane.plans import floods
from stormlane.plans.history import History
from stormlane.queries import analyses, places
from stormlane.queries import tables as table_queries
from stormlane.sources.schemas import DELIVERIES
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    read_raw_rows,
    collect_rows,
    run_named_sql,
    write_tables,
)

RAW_CSV_FIELDS = {
    **dict.fromkeys(DELIVERIES, ""),
    "order_id": "A1",
    "created_at": "2025-03-09T02:30:00Z",
    "sender_address": '" 5 ""Quay"", rear"',
    "weight": "-1.5e1",
}
PARSED_ROW = {
    **dict.fromkeys(DELIVERIES),
    "order_id": "A1",
    "created_at": datetime(2025, 3, 9, 2, 30),
    "sender_address": ' 5 "Quay", rear',
    "weight": -15.0,
}


def make_csv_line(**overrides):
    return ",".join({**RAW_CSV_FIELDS, **overrides}.values())


def make_csv_line_rows(lines):
    return [
        {"line_id": line_id, "file_name": "a.csv", "csv_line": line}
        for line_id, line in enumerate(lines)
    ]


def test_csv_load_parses_lines_and_flags_malformed_ones(spark, tmp_path):
    # The malformed lines are synthetic test data.
    cases = [
        (make_csv_line(), {}, True),
        (make_csv_line(mdh='""', sender_lat='"10.5"'), {"sender_lat": 10.5}, True),
        (make_csv_line(created_at="2025-03-09 09:30:00+07:00"), {}, True),
        (make_csv_line(order_id="ID"), {"order_id": "ID"}, True),
        (make_csv_line(weight="NaN"), {"weight": None}, False),
        (make_csv_line(weight=" 2"), {"weight": None}, False),
        (make_csv_line(created_at="2025-02-30T00:00:00"), {"created_at": None}, False),
        (
            make_csv_line(image_path='"open, to the end'),
            {"image_path": "open, to the end"},
            False,
        ),
        (make_csv_line() + ",extra", {}, False),
        ("A1", dict.fromkeys(("created_at", "sender_address", "weight")), False),
    ]
    skipped_lines = ["", "id,createdAt", "\ufeffid,createdAt"]
    folder = write_tables(
        tmp_path,
        delivery_csv_lines=make_csv_line_rows(
            [line for line, *_ in cases] + skipped_lines
        ),
    )
    expected = [
        {"line_id": n, **PARSED_ROW, **overrides, "is_clean": is_clean}
        for n, (_, overrides, is_clean) in enumerate(cases)
    ]
    assert_same_rows(table_queries.order_csv_load(spark, folder), expected)


def test_clean_csv_lines_match_python_csv_reader(spark):
    folder = data_dir("sf0.01")
    lines_by_id = {
        row["line_id"]: row["csv_line"]
        for row in read_raw_rows(folder, "delivery_csv_lines")
    }
    parsers = {"string": str, "double": float}
    clean_rows = collect_rows(
        table_queries.order_csv_load(spark, folder).where("is_clean")
    )
    assert len(clean_rows) > 0.8 * len(lines_by_id)
    for row in clean_rows:
        for (name, dtype), field in zip(
            DELIVERIES.items(),
            next(csv.reader([lines_by_id[row["line_id"]]])),
            strict=True,
        ):
            assert dtype not in parsers or row[name] == (
                parsers[dtype](field) if field else None
            )


def test_upsert_prefers_latest_clean_line_then_most_progressed_row(spark, tmp_path):
    existing_rows = [
        {"order_id": "A1", "delivered_at": at(900), "order_status": "success"},
        {"order_id": "B", "created_at": at(9), "order_status": "delivering"},
        *[
            {
                "order_id": "B",
                "created_at": at(),
                "delivered_at": at(5),
                "order_status": "returned",
            }
        ]
        * 2,
        {
            "order_id": "B",
            "created_at": at(),
            "delivered_at": at(5),
            "order_status": "Success",
        },
        {"order_status": "success"},
    ]
    lines = [
        make_csv_line(order_status="older"),
        make_csv_line(),
        make_csv_line(order_status="damaged", weight="x"),
        make_csv_line(order_id=""),
    ]
    folder = write_tables(
        tmp_path, deliveries=existing_rows, delivery_csv_lines=make_csv_line_rows(lines)
    )
    upserted = [
        tuple(row.values())
        for row in collect_rows(
            table_queries.order_upsert(spark, folder).orderBy("order_id")
        )
    ]
    assert upserted == [
        ("A1", 1, PARSED_ROW["created_at"], None, None),
        ("B", None, at(), at(5), "returned"),
    ]


def cluster_flood_reports(reports):
    depths = defaultdict(list)
    for report in reports:
        if report["hour_timestamp"] and (report["depth_cm"] or 0) > 0:
            cell = math.floor(100 * report["lat"]), math.floor(100 * report["lng"])
            depths[(report["hour_timestamp"], *cell)].append(report["depth_cm"])
    unvisited = set(depths)
    while unvisited:
        cluster = [unvisited.pop()]
        for hour, lat, lng in cluster:
            offsets = itertools.product((-1, 0, 1), repeat=3)
            neighbours = unvisited & {
                (hour + (at(hours=h) - at()), lat + y, lng + x) for h, y, x in offsets
            }
            unvisited -= neighbours
            cluster += neighbours
        yield {
            **dict(zip(("first_hour", "lat_cell", "lng_cell"), min(cluster))),
            "last_hour": max(cluster)[0],
            "spot_count": len(cluster),
            "cell_count": len({cell_hour[1:] for cell_hour in cluster}),
            "report_count": sum(len(depths[cell_hour]) for cell_hour in cluster),
            "max_depth_cm": max(max(depths[cell_hour]) for cell_hour in cluster),
        }


def test_flood_event_clusters_match_brute_force(spark, tables):
    expected = list(cluster_flood_reports(run_named_sql(tables, "clean_flood_reports")))
    assert_same_rows(places.flood_event_clusters(spark, tables), expected)


def test_flood_event_exceeding_edges_per_task_forms_one_cluster(spark, tmp_path):
    base_report = {"lng": 106.7, "depth_cm": 5.0, "verified": True}
    reports = [
        {
            **base_report,
            "reported_at": str(at(hours=hour)),
            "lat": 10.705 + hour % 2 / 100,
        }
        for hour in range(400)
    ]
    folder = write_tables(tmp_path, flood_reports=reports)
    events_df = floods.cluster_flood_events(
        History(spark, folder).flood_reports, edges_per_task=50
    )
    assert_same_rows(
        events_df,
        list(cluster_flood_reports(run_named_sql(folder, "clean_flood_reports"))),
    )
    assert events_df.count() == 1


@pytest.fixture(scope="module")
def many_orders(tables, tmp_path_factory):
    """Write enough orders in one month for the sketches to become approximate rather than exact."""
    rng = random.Random(2)
    orders = [
        {
            "created_at": at(60),
            "delivered_at": at(60 + rng.expovariate(0.01)),
            "expected_delivery_time": at(240),
            "service_type": "3h",
            "shipper": f"D{i % 9000}",
            "receiver_address": f"{i} Quay",
        }
        for i in range(30_000)
    ]
    raw_tables = {
        name: read_raw_rows(tables, name)
        for name in ("deliveries", "weather_hours", "flood_reports")
    }
    raw_tables["deliveries"] += orders
    folder = write_tables(tmp_path_factory.mktemp("many-orders"), **raw_tables)
    return folder, run_named_sql(folder, "final_features")


def test_approximate_quantiles_are_within_error_bound(spark, many_orders):
    (folder, features), groups = many_orders, defaultdict(list)
    for row in features:
        if row["service_type"] in ("3h", "5h") and row["delay_min"] is not None:
            groups[
                row["created_at"].date().replace(day=1),
                row["service_type"],
                row["has_flood"],
            ].append(row)
    quantile_specs = {f"delay_p{q}": ("delay_min", q / 100) for q in (50, 90, 99)}
    quantile_specs["duration_p90"] = ("actual_duration_min", 0.9)
    for result in collect_rows(analyses.delay_quantiles_approx(spark, folder)):
        group = groups.pop(
            (result["month_start"], result["service_type"], result["has_flood"])
        )
        assert result["order_count"] == len(group)
        for name, (source_col, q) in quantile_specs.items():
            values = [row[source_col] for row in group]
            assert result[name] in values
            assert sum(value < result[name] for value in values) <= (q + 0.005) * len(
                values
            )
            assert sum(value <= result[name] for value in values) >= (q - 0.005) * len(
                values
            )
    assert not groups


def test_approximate_distinct_counts_are_within_error_bound(spark, many_orders):
    (folder, features), groups = many_orders, defaultdict(list)
    for row in features:
        if row["created_at"]:
            for key in itertools.product(
                (f"{row['created_at']:%Y-%m}", "all"), (row["rain_level"], "all")
            ):
                groups[key].append(row)
    for result in collect_rows(analyses.active_drivers_approx(spark, folder)):
        group = groups.pop((result["period"], result["rain_level"]))
        assert result["order_count"] == len(group)
        for name, source_col in (
            ("driver_count", "shipper"),
            ("address_count", "receiver_address"),
        ):
            assert result[name] == pytest.approx(
                len({row[source_col] for row in group} - {None}), rel=0.03
            )
    assert not groups

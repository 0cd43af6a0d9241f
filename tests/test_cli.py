"""Tests for the CLI commands, run against the shared test SparkSession."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from stormlane import cli, queries
from stormlane.jobs.incremental import FeatureTable
from stormlane.jobs.stores import OrderTable
from stormlane.sources.formats import RawFolder
from stormlane.sources.schemas import DELIVERIES, MESSAGES
from stormlane.sources.topics import FolderTopic, read_payloads
from stormlane.streaming.alerts import ALERT_SCHEMA
from stormlane.streaming.deployment import SERVICES, Deployment
from stormlane.streaming.pricing import PRICE_SCHEMA
from stormlane.streaming.service import Service
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    CENTRE,
    STUB_MODELS,
    assert_same_rows,
    at,
    make_endpoints,
    make_df,
    make_message,
    read_raw_rows,
    run_named_sql,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **flags):
        argv = [*args, *(f"--{name}={value}" for name, value in flags.items())]
        options = cli.build_parser().parse_args(argv)
        options.command(spark, options)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def models(spark, tmp_path):
    STUB_MODELS.save(spark, f"{tmp_path}/models")
    return f"{tmp_path}/models"


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text
        for name, query in queries.catalog().items()
    )


def test_selected_stage_writes_table_queryable_with_sql(run, tables, tmp_path):
    count = len(read_raw_rows(tables, "deliveries"))
    assert f"|clean_orders|{count}|" in run(
        "batch", "--stages", "orders", raw=tables, out=tmp_path
    )
    assert "|150|" in run(
        "sql", "SELECT count(*) FROM clean_orders WHERE order_id = 'HOT'", out=tmp_path
    )


def test_query_writes_only_to_new_path(run, spark, tables, tmp_path):
    run("query", "flood_hourly", raw=tables, write=tmp_path / "floods")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/floods"), run_named_sql(tables, "flood_hourly")
    )
    with pytest.raises(AnalysisException, match="exists"):
        run("query", "flood_hourly", raw=tables, write=tmp_path)


def test_reapplying_load_is_idempotent(run, spark, tmp_path):
    load_dir = write_tables(tmp_path / "load", **make_edge_case_tables())
    out_dir = tmp_path / "out"
    for _ in range(2):
        run("apply-load", load=load_dir, raw=load_dir, out=out_dir)
        run("merge-orders", load=load_dir, out=out_dir)
    assert "|post_id|" in run("store-quotes", load=load_dir, out=out_dir)
    order_ids = [row["order_id"] for row in read_raw_rows(load_dir, "deliveries")]
    assert FeatureTable(spark, f"{out_dir}/features_by_date").read().count() == len(
        order_ids
    )
    assert OrderTable(spark, f"{out_dir}/orders").current.read().count() == len(
        set(order_ids) - {None}
    )
    with pytest.raises(FileNotFoundError):
        run("merge-orders", load=out_dir, out=out_dir)


def test_ingests_new_files_from_previously_loaded_folder(run, spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw")
    load_dir = tmp_path / "a load"
    out_dir = tmp_path / "out"
    for order_id in "ab":
        orders_df = make_df(
            spark, DELIVERIES, [{"order_id": order_id, "created_at": at()}]
        )
        orders_df.write.mode("append").parquet(f"{load_dir}/deliveries.parquet")
        run("apply-load", load=load_dir, raw=raw_dir, out=out_dir)
        run("merge-orders", load=load_dir, out=out_dir)
    for table in (
        FeatureTable(spark, f"{out_dir}/features_by_date"),
        OrderTable(spark, f"{out_dir}/orders").current,
    ):
        assert sorted(row.order_id for row in table.read().collect()) == ["a", "b"]


def test_rejects_file_modified_after_being_applied(run, tmp_path):
    load_dir = write_tables(tmp_path / "load", deliveries=[{"order_id": "a"}])
    run("apply-load", load=load_dir, raw=load_dir, out=tmp_path / "out")
    write_tables(tmp_path / "load", deliveries=[{"order_id": "a"}, {"order_id": "b"}])
    with pytest.raises(ValueError, match="changed after being applied"):
        run("apply-load", load=load_dir, raw=load_dir, out=tmp_path / "out")


def test_options_set_time_zone_and_bounding_box(run, spark, tmp_path):
    reports = [
        {
            "reported_at": "2024-07-01 12:00:00",
            "lat": lat,
            "lng": -9.1,
            "verified": True,
        }
        for lat in (38.7, 40)
    ]
    paths = {
        "raw": write_tables(tmp_path / "raw", flood_reports=reports),
        "out": tmp_path / "out",
    }
    flood_args = ("batch", "--stages", "floods", "--box", "38", "39", "-10", "-9")
    with pytest.raises(ValueError, match="no time zone"):
        run(*flood_args, zone="Europe/Atlantis", **paths)
    assert not paths["out"].exists()
    for zone, hour in (("Europe/Lisbon", 13), ("Atlantic/Azores", 12)):
        run(*flood_args, zone=zone, **paths)
        (report,) = spark.read.parquet(
            f"{paths['out']}/tables/clean_flood_reports"
        ).collect()
        assert report.reported_at == datetime(2024, 7, 1, hour)


def test_emits_flood_alert_when_weather_feed_is_down(run, spark, models, tmp_path):
    def make_order(msg_id, minute):
        return make_message(
            msg_id,
            at(minute),
            {
                "order_id": str(msg_id),
                "createdAt": at(minute),
                **make_endpoints(CENTRE, CENTRE),
            },
        )

    flood_message = make_message(
        1, at(2), {"lat": CENTRE[0], "lng": CENTRE[1], "depth_cm": 40}
    )
    for topic, rows in (
        ("orders", [make_order(1, 0), make_order(2, 45)]),
        ("water_levels", [flood_message]),
    ):
        FolderTopic(spark, f"{tmp_path}/{topic}").publish(
            make_df(spark, MESSAGES, rows), "all"
        )
    run(
        "serve",
        "risk_alerts",
        "--once",
        topics=tmp_path,
        raw=tmp_path,
        models=models,
        state=tmp_path / "state",
    )
    alerts_df = read_payloads(
        FolderTopic(spark, f"{tmp_path}/risk_alerts"), ALERT_SCHEMA
    )
    assert list(
        map(tuple, alerts_df.select("order_id", "reason", "max_depth_cm").collect())
    ) == [("1", "flood", 40)]


def test_live_publishes_each_eta_once_and_removes_processed_files(
    run, spark, models, tmp_path
):
    drop_dir = tmp_path / "drop"
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    weather_df = make_df(
        spark, MESSAGES, [make_message(1, now, {"timestamp": now, "prcp_mm": 0})]
    )
    FolderTopic(spark, f"{tmp_path}/topics/weather").publish(weather_df, "reading")
    drop_dir.mkdir()

    def run_live(**files):
        for name, text in files.items():
            (drop_dir / f"{name}.json").write_text(text)
        paths = {
            "drop": drop_dir,
            "topics": tmp_path / "topics",
            "models": models,
            "state": tmp_path / "state",
        }
        return run("live", "--once", "--show", **paths)

    # The truncated file and the empty file are synthetic test cases.
    order_json = json.dumps({"order_id": "A", "serviceType": "3h"}, indent=2)
    output = run_live(order_1=order_json, order_2="{", order_4="", notes="{}")
    assert "|A|normal|30.0|" in output and "|files_seen|3|" in output
    output = run_live(
        order_3=json.dumps({"order_id": "B", "serviceType": "5h", "distance_km": 3})
    )
    assert (
        "|B|normal|45.0|" in output
        and "|A|" not in output
        and "|etas_published|2|" in output
    )
    assert {file.name for file in drop_dir.iterdir()} == {
        "notes.json",
        "order_2.json",
        "order_4.json",
    }


def test_service_output_on_topics_matches_replay(
    run, spark, live_tables, models, tmp_path
):
    for topic, table in (("orders", "order_messages"), ("weather", "weather_messages")):
        rows = [*read_raw_rows(live_tables, table), {"received_at": at(days=2)}]
        FolderTopic(spark, f"{tmp_path}/{topic}").publish(
            make_df(spark, MESSAGES, rows), "all"
        )
    run(
        "serve",
        "prices",
        "--once",
        topics=tmp_path,
        raw=live_tables,
        models=models,
        state=tmp_path / "state",
    )
    prices_df = read_payloads(FolderTopic(spark, f"{tmp_path}/prices"), PRICE_SCHEMA)
    assert_same_rows(prices_df, run_named_sql(live_tables, "dynamic_pricing_stream"))


def test_all_services_register_in_one_deployment(spark, tables, models, tmp_path):
    for table in (
        "weather_hours",
        "market_hours",
        "flood_reports",
        "road_segments",
        "weather_polls",
        "eta_posts",
    ):
        RawFolder(spark, tables).read(table).write.parquet(
            f"{tmp_path}/raw/{table}.parquet"
        )
    deployment = Deployment(
        Service(spark, f"{tmp_path}/state"),
        f"{tmp_path}/topics",
        f"{tmp_path}/raw",
        models,
    )
    for add_service in SERVICES.values():
        add_service(deployment)
    helper_steps = {
        "weather_polls",
        "first_messages",
        "rain_onsets",
        "orders_inbox",
        "weather_inbox",
        "water_levels_inbox",
    }
    assert set(deployment.service.steps) == {*SERVICES, *helper_steps} - {"weather"}

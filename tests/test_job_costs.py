"""Tests for batch job read and shuffle volumes, and for correctness on edge cases. All data is synthetic."""

import json
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from stormlane.jobs import batch, processing, reports
from stormlane.plans import delay, features, income
from stormlane.sources.formats import RawFolder
from stormlane.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    read_csv_rows,
    run_named_sql,
    write_tables,
)

ORDER_COUNT = 24_000


@pytest.fixture
def cost_of(spark, tmp_path_factory):
    """Return a function that runs a job and counts its ``read`` and ``shuffled`` rows from the Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure_job(job, *args):
        log_dir = tmp_path_factory.mktemp("events")
        listener_args = (
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job(*args)
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        row_counts = Counter()
        for event in (log_dir / "job").read_bytes().splitlines():
            if task_metrics := json.loads(event).get("Task Metrics"):
                row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
                row_counts["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
        return row_counts

    return measure_job


def processed(spark, raw_dir):
    warehouse = Warehouse.temporary(spark)
    batch.BatchRun(RawFolder(spark, raw_dir), warehouse).run(batch.PROCESSING_STAGES)
    return warehouse


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Return a warehouse with a year of orders, far outnumbering the rows in all other source tables."""
    orders = [
        {
            "created_at": at(22 * i),
            "delivered_at": at(22 * i + 50),
            "service_type": "3h",
        }
        for i in range(ORDER_COUNT)
    ]
    warehouse = processed(
        spark,
        write_tables(
            tmp_path_factory.mktemp("busy"),
            **{**make_edge_case_tables(), "deliveries": orders},
        ),
    )
    processing.build_features(warehouse)
    return warehouse


def test_feature_job_scans_orders_once_to_validate_and_once_to_write(
    busy, cost_of, monkeypatch
):
    monkeypatch.setattr(Warehouse, "export_sample", lambda *_: None)
    assert cost_of(processing.build_features, busy)["read"] // ORDER_COUNT == 2


@pytest.mark.parametrize(
    "orders",
    [[], [{}, {}], make_edge_case_tables()["deliveries"] * 2],
    ids=["none", "blank", "twice"],
)
def test_edge_case_orders_pass_join_row_count_check(
    spark, tmp_path, either_size, orders
):
    raw_dir = write_tables(
        tmp_path, **{**make_edge_case_tables(), "deliveries": orders}
    )
    assert_same_rows(
        processing.build_features(processed(spark, raw_dir)),
        run_named_sql(raw_dir, "final_features"),
    )


def test_join_fan_out_fails_row_count_check(busy, either_size, monkeypatch):
    original = features.hourly_conditions
    monkeypatch.setattr(
        features,
        "hourly_conditions",
        lambda *feeds: original(*feeds).union(original(*feeds)),
    )
    with pytest.raises(RuntimeError, match=f"turned {ORDER_COUNT} orders into"):
        processing.build_features(busy)
    assert busy.read(processing.FEATURES).count() == ORDER_COUNT


def test_feature_job_deduplicates_each_hourly_feed_once(busy, monkeypatch):
    monkeypatch.setattr(features, "settled_hours", Mock(wraps=features.settled_hours))
    processing.build_features(busy)
    assert features.settled_hours.call_count == 2


def test_conflict_tables_keep_duplicates_and_exclude_null_timestamps(
    spark, tmp_path, either_size
):
    readings = [
        (at(), 1.0),
        (at(), 1.0),
        (at(), None),
        (at(60), 2.0),
        (at(60), 2.0),
        (None, 3.0),
        (None, 4.0),
    ]
    weather = [
        {"observed_at": time, "air_temp": temperature} for time, temperature in readings
    ]
    warehouse = processed(spark, write_tables(tmp_path, weather_hours=weather))
    processing.build_features(warehouse)
    conflicts_df = warehouse.read("conflicting_weather")
    assert_same_rows(
        conflicts_df.select("temp_c"),
        [{"temp_c": 1.0}, {"temp_c": 1.0}, {"temp_c": None}],
    )
    assert_same_rows(
        conflicts_df, features.find_conflicting_rows(warehouse.read(processing.WEATHER))
    )
    assert warehouse.read("conflicting_market").isEmpty()


@pytest.mark.parametrize(
    ("stored", "size", "read"), [(800, 150, 200), (800, 1000, 800), (0, 10, 0)]
)
def test_sample_export_reads_only_required_files(spark, cost_of, stored, size, read):
    warehouse = Warehouse.temporary(spark)
    table, _ = warehouse.write("numbers", spark.range(0, stored, numPartitions=8))
    assert cost_of(warehouse.export_sample, "sample", table, size) == Counter(
        read=read, shuffled=0
    )
    assert len(
        {row["id"] for row in read_csv_rows(warehouse.csv_path("sample"))}
    ) == min(stored, size)


@pytest.mark.parametrize("job", [reports.analyse_delays, reports.analyse_income])
def test_reports_in_same_job_share_one_scan(busy, cost_of, job):
    assert cost_of(job, busy)["read"] // ORDER_COUNT == 1


@pytest.fixture(scope="module")
def odd_features(spark, tables):
    return processing.build_features(processed(spark, tables))


@pytest.mark.parametrize(
    "kept",
    [
        "true",
        "false",
        "prcp_mm IS NULL",
        "delay_min IS NULL",
        "actual_duration_min <= 0",
    ],
)
def test_reports_from_subtotals_match_reports_from_features(odd_features, kept):
    features_df = odd_features.where(kept)
    for report in (delay.rain_impact, delay.compound_risk, delay.late_hotspots):
        assert_same_rows(
            report(delay.lateness_subtotals(features_df)),
            report(features_df),
            tolerance=1e-12,
        )
    for report in (income.economic_penalty, income.pricing_simulation):
        assert_same_rows(
            report(income.economic_subtotals(features_df)),
            report(features_df),
            tolerance=1e-12,
        )


@pytest.mark.parametrize(
    "terms", [{"surcharges": {"rain_flood": 1.8, "rain_only": 1.3}}, {"fee": "weight"}]
)
def test_subtotals_require_matching_pricing_parameters(odd_features, terms):
    simulation_df = income.pricing_simulation(
        income.economic_subtotals(odd_features, **terms), **terms
    )
    assert_same_rows(simulation_df, income.pricing_simulation(odd_features, **terms))
    with pytest.raises(AnalysisException):
        income.pricing_simulation(income.economic_subtotals(odd_features), **terms)

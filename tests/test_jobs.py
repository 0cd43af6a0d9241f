"""Tests for batch job outputs and resume behaviour."""

import logging
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stormlane.jobs import batch, processing, stores, training
from stormlane.jobs.incremental import FeatureTable, daily_summary
from stormlane.models.eta import EtaModels
from stormlane.plans.history import History
from stormlane.sources.formats import RawFolder
from stormlane.sources.schemas import DELIVERIES, ETA_POSTS
from stormlane.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    CENTRE,
    assert_same_rows,
    at,
    read_csv_rows,
    data_dir,
    make_df,
    collect_rows,
    run_named_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    """Return a batch run that was resumed after failing partway through writing the feature table."""
    batch_run = batch.BatchRun(
        RawFolder(spark, tables), Warehouse(spark, str(tmp_path_factory.mktemp("out")))
    )

    def fail_after_partial_write(warehouse):
        warehouse.write(processing.FEATURES, warehouse.read(processing.ORDERS).limit(3))
        raise OSError("The disk is gone.")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            batch.STAGES,
            "features",
            replace(batch.STAGES["features"], job=fail_after_partial_write),
        )
        batch_run.run()
    with pytest.raises(RuntimeError, match="before features"):
        batch_run.run(["delays"])
    assert batch_run.run() == ["features", "delays", "income", "routes"]
    return batch_run


def test_resumed_run_produces_complete_output(run, tables):
    assert_same_rows(run.row_counts(), run_named_sql(tables, "batch_run_all"))
    assert run.run() == []


def test_each_report_is_single_sorted_and_rounded_csv(run, tables):
    expected = sorted(
        run_named_sql(tables, "compound_risk"),
        key=lambda row: -row["late_probability_pct"],
    )
    actual = read_csv_rows(run.out.csv_path("compound_risk"))
    assert [row["risk_segment"] for row in actual] == [
        row["risk_segment"] for row in expected
    ]
    assert [float(row["avg_delay_min"]) for row in actual] == [
        round(row["avg_delay_min"], 2) for row in expected
    ]

    efficiencies = sorted(
        round(row["avg_efficiency"], 4)
        for row in run_named_sql(tables, "route_analysis")
    )
    actual = read_csv_rows(run.out.csv_path("route_efficiency"))
    assert [float(row["avg_efficiency"]) for row in actual] == efficiencies[::-1]


def test_writes_csv_copies_sample_and_conflicts(run, spark):
    assert (
        len(read_csv_rows(run.out.csv_path("final_features_sample")))
        == processing.SAMPLE_SIZE
    )
    csv_df = spark.read.csv(
        run.out.csv_path(processing.ORDERS), header=True, multiLine=True, escape='"'
    )
    assert csv_df.count() == run.out.read(processing.ORDERS).count()
    conflicts_df = run.out.read("conflicting_weather").where(
        F.year("hour_timestamp") == at().year
    )
    assert conflicts_df.count() == 4


def test_date_range_read_prunes_partitions(run, capsys):
    start_date = date(2023, 3, 20)
    end_date = date(2023, 4, 10)
    filtered_df = run.out.read_dates(processing.FEATURES, start_date, end_date)
    assert_same_rows(
        filtered_df,
        run.out.read(processing.FEATURES).where(
            F.to_date("created_at").between(start_date, end_date)
        ),
    )
    filtered_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 2023-03-01.*<= 2023-04-10", capsys.readouterr().out
    )


def test_join_that_drops_orders_does_not_overwrite_features(run, monkeypatch):
    files_before = run.out.read(processing.FEATURES).inputFiles()
    monkeypatch.setattr(
        "stormlane.plans.features.order_features", lambda orders, hours: orders.limit(3)
    )
    with pytest.raises(RuntimeError, match="into 3 rows"):
        processing.build_features(run.out)
    assert sorted(run.out.read(processing.FEATURES).inputFiles()) == sorted(
        files_before
    )


def test_rerunning_stage_invalidates_downstream_stages(run):
    assert run.run(["models", "predictions"]) == ["models", "predictions"]
    assert run.run(["models"], again=True) == ["models"]
    assert run.run(["features", "models", "predictions"]) == ["predictions"]


def test_optional_stages_run_by_name(run, spark, tables):
    run.run(["quality", "market_fees", "route_profiles", "wide_models"])
    assert_same_rows(
        run.out.read(processing.ORDER_QUALITY),
        run_named_sql(tables, "order_quality_report"),
    )
    route_store = stores.RouteStore(spark, f"{run.out.path}/route_profiles")
    assert_same_rows(
        route_store.table.read(), run_named_sql(tables, "route_feature_store")
    )
    assert (
        len(
            EtaModels.load(spark, run.out.model_path(training.WIDE_ETA_MODELS)).segments
        )
        == 6
    )


def test_raw_table_change_invalidates_its_stage(spark, tmp_path):
    raw = RawFolder(
        spark, write_tables(tmp_path / "raw", deliveries=[{"order_id": "a"}])
    )
    batch_run = batch.BatchRun(
        raw, Warehouse(spark, f"{tmp_path}/out", csv_copies=False)
    )
    assert (batch_run.run(["orders"]), batch_run.run(["orders"])) == (["orders"], [])
    write_tables(tmp_path / "raw", deliveries=[{"order_id": "a"}, {"order_id": "b"}])
    assert batch_run.run(["orders"]) == ["orders"]
    assert batch_run.out.read(processing.ORDERS).count() == 2


def test_weather_job_fails_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows"):
        processing.process_weather(
            RawFolder(spark, write_tables(tmp_path)), Warehouse.temporary(spark)
        )


@pytest.mark.parametrize(("expected_size", "published"), [(159, True), (160, False)])
def test_publishes_catalog_only_with_expected_size(
    spark, tmp_path, expected_size, published
):
    warehouse = Warehouse(spark, str(tmp_path))
    counts_df = processing.publish_catalog(
        RawFolder(spark, data_dir("sf0.001")), warehouse, expected_size
    )
    assert counts_df.where("dimension = 'total'").first().point_count == 159
    assert Path(warehouse.csv_path("flood_points")).exists() == published


def test_catalog_with_swapped_columns_fails_validation(spark, tmp_path):
    header = "flood_point_id,street_name,district,longitude,latitude,nominal_severity"
    (tmp_path / "flood_points.csv").write_text(
        f"{header}\nP1,Quay,Harbour,106.7,10.78,low\n"
    )
    (error,) = processing.find_catalog_errors(
        RawFolder(spark, str(tmp_path)), expected_size=1
    )
    assert "columns" in error


def test_incremental_loads_match_full_feature_build(spark, odd_tables, tmp_path):
    history = History(spark, odd_tables)
    table = FeatureTable(spark, str(tmp_path))
    orders_df = history.raw.read("deliveries")
    reports_df = history.raw.read("flood_reports")
    in_first_load = F.col("weight").eqNullSafe(2.0)
    is_verified = F.col("verified").eqNullSafe(True)

    def apply_load(name, *dfs):
        return table.apply_load(name, *dfs, history.weather, history.market)

    apply_load("first", orders_df.where(in_first_load), reports_df.limit(0))
    with pytest.raises(PySparkException):
        apply_load(
            "second",
            orders_df.withColumn(
                "mdh", F.raise_error("The load broke off.").cast("string")
            ),
            reports_df,
        )
    second_load = orders_df.where(~in_first_load), reports_df.where(is_verified)
    assert apply_load("second", *second_load) == ["1969-12-31", "2025-03-09", "unknown"]
    assert apply_load("second", *second_load) == []
    files_before = table.read(["unknown"]).inputFiles()
    assert apply_load(
        "late-reports", orders_df.limit(0), reports_df.where(~is_verified)
    ) == ["2025-03-09"]
    assert table.read(["unknown"]).inputFiles() == files_before
    assert_same_rows(table.read(), run_named_sql(odd_tables, "final_features"))
    assert_same_rows(
        daily_summary(table.read()), run_named_sql(odd_tables, "daily_summary")
    )


def test_malformed_lines_are_quarantined_and_counted(spark, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path))
    lines_df = RawFolder(spark, data_dir("sf0.01")).read("delivery_csv_lines")
    with caplog.at_level(logging.INFO, "stormlane"):
        loaded_df = stores.load_export_lines(lines_df, warehouse)
    malformed_df = lines_df.join(loaded_df.where("NOT is_clean"), "line_id", "semi")
    assert_same_rows(warehouse.read("order_lines_quarantine"), malformed_df)
    assert (
        f"Loaded {loaded_df.count()} lines, of which {malformed_df.count()} are damaged"
        in caplog.text
    )


def test_export_merge_is_order_independent(spark, tmp_path):
    def make_lines_df(*rows):
        records = (
            dict(zip(("line_id", "order_id", "mdh"), row), is_clean=True)
            for row in rows
        )
        return make_df(
            spark, {"line_id": "bigint", **DELIVERIES, "is_clean": "boolean"}, records
        )

    exports = {
        "a": make_lines_df((1, "x", "old"), (4, "y", None), (5, None, "lost")),
        "b": make_lines_df((2, "x", "new"), (3, "y", "old")),
    }
    for merge_order in ("ab", "bab"):
        table = stores.OrderTable(spark, f"{tmp_path}/{merge_order}")
        for attempt, name in enumerate(merge_order):
            table.merge_lines(exports[name], f"{name}{attempt}")
        assert dict(table.current.read(["order_id", "mdh"]).collect()) == {
            "x": "new",
            "y": None,
        }
        assert [row.mdh for row in table.without_id.read().collect()] == ["lost"]


def test_result_store_deduplicates_posts_and_reads_newest_first(spark, tmp_path):
    def make_post(post_id, minute, distance=2.0):
        return dict(
            zip(ETA_POSTS, (post_id, at(minute), "a", distance, 30.04, 41.26, "rain"))
        )

    store = stores.ResultStore(spark, str(tmp_path))
    assert (
        store.add(
            make_df(
                spark,
                ETA_POSTS,
                [
                    make_post(1, 9),
                    make_post(2, 5),
                    make_post(2, 5),
                    make_post(3, 99, None),
                ],
            )
        )
        == 1
    )
    assert store.add(make_df(spark, ETA_POSTS, [make_post(2, 5), make_post(4, 9)])) == 0
    assert [
        (row["post_id"], row["eta_change_min"]) for row in collect_rows(store.newest(2))
    ] == [(4, 11.2), (1, 11.2)]
    assert dict(store.with_recency().select("post_id", "recency").collect()) == {
        4: 1,
        1: 2,
        2: 3,
    }
    store.add(
        make_df(
            spark,
            ETA_POSTS,
            [make_post(5 + month, 50_000 * month) for month in range(1, 5)],
        )
    )
    assert [
        [row.post_id for row in store.newest(count).collect()] for count in (2, 5)
    ] == [[9, 8], [9, 8, 7, 6, 4]]


def test_route_profiles_are_upserted_by_key(spark, odd_tables, tmp_path):
    features_df = History(spark, odd_tables).features
    route_store = stores.RouteStore(spark, str(tmp_path))
    route_store.refresh(features_df)
    count_before = route_store.table.read().count()
    route_store.refresh(features_df.where("order_id = 'HOT'"))
    assert route_store.table.read().count() == count_before
    assert (
        route_store.look_up(CENTRE, CENTRE).where("has_flood = 1").first().trip_count
        == 150
    )

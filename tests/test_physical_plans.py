"""Tests of the physical plan properties that determine scalability, such as shuffles and pushdown."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from stormlane.plans import delay
from stormlane.plans.history import MARKET, History
from stormlane.streaming.messages import decode_orders, is_ok
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def history(spark, tables):
    return History(spark, tables)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_features_do_not_shuffle_orders(history, plan_of):
    assert count_shuffles(plan_of(history.features)) == 0


def test_report_prunes_columns_and_pushes_down_filters(history, plan_of):
    plan = plan_of(delay.rain_impact(history.features))
    assert "PushedFilters: [In(service_type, [3h,5h])]" in plan
    assert "address" not in plan and "fuel_price" not in plan
    assert count_shuffles(plan) == 1


def test_features_read_only_requested_sources(spark, tables, history, tmp_path):
    for table in ("deliveries", "market_hours"):
        shutil.copy(f"{tables}/{table}.parquet", tmp_path)
    features_df = History(spark, str(tmp_path), [MARKET]).features
    assert_same_rows(features_df, history.features.select(*features_df.columns))


def test_city_and_trust_filters_are_pushed_down_to_flood_report_scan(history, plan_of):
    pushed_filters = re.search("PushedFilters.*", plan_of(history.flood_reports))[0]
    assert (
        "GreaterThanOrEqual(lat,10.4)" in pushed_filters
        and "report_source" in pushed_filters
    )


def test_payload_is_parsed_once_regardless_of_downstream_filters(history, plan_of):
    decoded_df = decode_orders(history.raw.read("order_messages")).where(
        is_ok() & (F.col("distance_km") > 1)
    )
    assert plan_of(decoded_df).count("from_json") == 1

"""Tests for file I/O, persisted tables, topics and scratch storage."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stormlane import scratch
from stormlane.functions.times import to_instant
from stormlane.session import run_concurrently, overridden
from stormlane.sources import topics
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import MULTILINE_CSV_SETTING, RawFolder, write_csv
from stormlane.sources.schemas import MESSAGES, WEATHER_HOURS, to_ddl
from stormlane.sources.tables import AppendTable, KeyedTable
from tests.support import assert_same_rows, at, make_df, collect_rows

STOCK_SCHEMA = {"key": "string", "version": "int", "value": "string"}


def make_stock_df(spark, *rows):
    return make_df(spark, STOCK_SCHEMA, (dict(zip(STOCK_SCHEMA, row)) for row in rows))


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize(
    "table", ["deliveries", "weather_hours", "flood_reports", "market_hours"]
)
def test_csv_round_trip(spark, tables, tmp_path, table):
    source_df = RawFolder(spark, tables).read(table)
    write_csv(source_df, f"{tmp_path}/{table}.csv")
    reloaded_df = RawFolder(spark, str(tmp_path), multiline_csv=True).read(table)
    assert sorted(map(repr, collect_rows(reloaded_df))) == sorted(
        map(repr, collect_rows(source_df))
    )


def test_csv_reader_nulls_only_malformed_fields(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        ",".join(WEATHER_HOURS),
        "2025-03-08T18:00:00Z,warm,80,1.5",
        "noon,27.5,80.5,,,,,,9,extra",
    ]
    (tmp_path / "weather_hours.csv").write_text("\n".join(lines))
    rows = collect_rows(RawFolder(spark, str(tmp_path)).read("weather_hours"))
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert non_null_fields == [
        {"observed_at": at(), "rhum": 80, "prcp": 1.5},
        {"air_temp": 27.5, "coco": 9},
    ]


def test_session_config_enables_multiline_csv(spark, tmp_path):
    (tmp_path / "deliveries.csv").write_text('order_id\n"two\nlines"\n')
    with overridden(spark, {MULTILINE_CSV_SETTING: True}):
        assert (
            RawFolder(spark, str(tmp_path)).read("deliveries").first().order_id
            == "two\nlines"
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="deliveries"):
        RawFolder(spark, str(tmp_path)).read("deliveries")


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), to_ddl(STOCK_SCHEMA))
    assert read_sorted_rows(table) == []
    for label in ("first", "first", None, None):
        table.append(make_stock_df(spark, ("a", 1, str(label))), label)
    assert [value for *_, value in read_sorted_rows(table)] == ["None", "None", "first"]
    assert table.read_labelled("first").count() == 1


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), to_ddl(STOCK_SCHEMA))
    table.append(make_stock_df(spark, ("a", 1, "kept")))
    df = make_stock_df(spark, ("b", 1, "x"), ("c", 0, "y"))
    with pytest.raises(PySparkException):
        table.append(
            df.withColumn("version", (1 / F.col("version")).cast("int")), "load"
        )
    assert read_sorted_rows(table) == [("a", 1, "kept")]
    table.append(df, "load")
    assert len(read_sorted_rows(table)) == 3


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        to_ddl(STOCK_SCHEMA),
        ["key"],
        newest_by=["version"],
        merge_width=3,
    )
    table.upsert(
        make_stock_df(
            spark, ("a", 5, "newest"), ("b", 1, "z: replaced by a later commit")
        ),
        "one",
    )
    table.upsert(make_stock_df(spark, ("a", 4, "older"), ("b", 1, "later")), "two")
    expected = [("a", 5, "newest"), ("b", 1, "later")]
    assert (read_sorted_rows(table), table.superseded()) == (expected, [])
    table.upsert(make_stock_df(spark, ("a", None, "unversioned")), "three")
    table.upsert(make_stock_df(spark, ("b", 1, "replayed")), "one")
    assert (read_sorted_rows(table), len(table.superseded())) == (expected, 3)


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), to_ddl(STOCK_SCHEMA), ["key"])
    table.upsert(make_stock_df(spark, *((str(key), 0, "bulk") for key in range(2000))))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 101):
        table.upsert(
            make_stock_df(spark, (str(batch_id % 70), batch_id, "changed")),
            f"batch{batch_id}",
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(list(tmp_path.glob("*/*"))) < 35
    )
    assert sorted(
        row.version for row in table.read().where("version > 0").collect()
    ) == list(range(31, 101))
    assert table.read().count() == 2000


def test_append_reads_only_recent_commit_log_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stormlane.sources.tables.COMMITS_PER_PAGE", 2)
    table = AppendTable(spark, str(tmp_path), to_ddl(STOCK_SCHEMA))
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 6):
        table.append(make_stock_df(spark, ("a", batch_id, None)), f"batch{batch_id}")
    assert len(table.commits.recent()) == 3 and [
        version for _, version, _ in read_sorted_rows(table)
    ] == list(range(7))


def test_cleanup_removes_only_directories_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError), StoragePath(
        spark, f"{tmp_path}/theirs"
    ).made_for_block():
        pass
    with StoragePath(spark, f"{tmp_path}/ours").made_for_block() as temp_dir:
        (temp_dir / "note").write_text("gone")
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
    with pytest.raises(PermissionError):
        StoragePath(spark, f"{tmp_path}/theirs").withdraw()


def test_kafka_record_round_trip(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp_ntz",
        "value": "string",
    }
    records = make_df(
        spark,
        schema,
        (dict(zip(schema, row)) for row in [(1, 5, at(), "{}"), (0, 6, at(1), None)]),
    )
    kafka_df = records.withColumns(
        {"timestamp": to_instant("timestamp"), "value": F.col("value").cast("binary")}
    )
    null_headers = F.lit(None).cast("array<struct<key: string, value: binary>>")
    messages = topics.from_kafka_records(kafka_df.withColumn("headers", null_headers))
    assert_same_rows(
        messages,
        [
            dict(zip(MESSAGES, row))
            for row in [(2**48 + 5, at(), "{}"), (None, at(1), None)]
        ],
    )
    new_metadata = {
        "partition": F.lit(3),
        "offset": F.lit(0),
        "timestamp": F.current_timestamp(),
    }
    assert_same_rows(
        topics.from_kafka_records(
            topics.to_kafka_records(messages).withColumns(new_metadata)
        ),
        messages,
    )
    assert topics.open_topic(spark, "kafka://a:1,b:2/orders").reading_options() == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }


def test_json_payload_round_trip(spark, tmp_path):
    schema = {**MESSAGES, "number": "double"}
    values = [
        (1, at(510, microseconds=1), 'a "b"\n', 0.1 + 0.2),
        (2, at(), None, math.inf),
    ]
    df = make_df(spark, schema, (dict(zip(schema, row)) for row in values))
    topic = topics.open_topic(spark, str(tmp_path))
    topic.publish(topics.to_messages(df, topics.to_json_payload(*schema)), "batch")
    assert_same_rows(topics.read_payloads(topic, to_ddl(schema)), df, tolerance=0)


def test_materialize_writes_to_checkpoint_dir_and_reports_size(spark):
    with scratch.short_lived(spark):
        materialized = scratch.materialize(
            make_stock_df(spark, ("a", 1, "x" * 5000), (None, None, None)), "stock"
        )
        file = Path(materialized.rows.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_DIR_SETTING)
        )
        assert materialized.count == 2 and 5000 < materialized.bytes < 5200
        assert materialized.fits_broadcast
        with overridden(spark, {scratch.BROADCAST_BYTES_SETTING: 5000}):
            assert not materialized.fits_broadcast
    assert not file.exists()


def test_broadcast_threshold_includes_hash_table_overhead_for_narrow_rows(spark):
    narrow_df = spark.range(0).select("id", F.col("id").alias("count"))
    assert scratch.MaterializedTable(
        narrow_df, count=100_000, bytes=100_000 * 32
    ).fits_broadcast
    assert not scratch.MaterializedTable(
        narrow_df, count=3_000_000, bytes=3_000_000 * 32
    ).fits_broadcast


def test_materialize_and_clean_up_deletes_intermediate_files(spark):
    intermediate_files = []

    def count_by_parity():
        numbers_df = scratch.materialize(spark.range(10), "numbers").rows
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in numbers_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return numbers_df.groupBy((F.col("id") % 2).alias("parity")).count()

    result = scratch.materialize_and_clean_up(spark, count_by_parity, "parities")
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert result.count == 2 and sorted(result.rows.collect()) == [(0, 5), (1, 5)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

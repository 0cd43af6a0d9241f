"""Tests of replaying recorded messages in multiple batches. The messages are synthetic test data."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stormlane.functions.times import MINUTE, to_micros
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import RawFolder
from stormlane.sources.schemas import MESSAGES, to_ddl
from stormlane.streaming.inbox import Feed
from stormlane.streaming.replay import Replay
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_message,
    read_raw_rows,
    collect_rows,
    write_tables,
)


@pytest.mark.parametrize("portions", [1, 3])
def test_replay_writes_each_message_exactly_once(spark, tmp_path, portions):
    folder = write_tables(
        tmp_path,
        order_messages=[
            make_message(n, at(n), {"order_id": str(n)}) for n in range(30)
        ],
    )
    replay = Replay(RawFolder(spark, folder), portions)
    replayed_table = replay.played("order_messages")
    replay.play()
    assert len(replayed_table.commits.names()) == portions
    assert_same_rows(
        replayed_table.read().where("msg_id IS NOT NULL"),
        read_raw_rows(folder, "order_messages"),
    )
    assert replayed_table.read().where("msg_id IS NULL").count() == 1
    files = Path(replay.service.folder.path).parent.rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 30 + 1


def test_feed_watermark_applies_to_staged_batches_across_restarts(spark, tmp_path):
    def ingest_batch(label, arrival_times, idle_until=None):
        staging_dir = tmp_path / label
        if arrival_times:
            staging_dir.mkdir()
            rows = [
                make_message(msg_id, received_at, "{}")
                for msg_id, received_at in arrival_times.items()
            ]
            pq.write_table(
                make_arrow_table(MESSAGES, rows), staging_dir / "part.parquet"
            )
        feed = Feed(StoragePath(spark, f"{tmp_path}/feed"), to_ddl(MESSAGES), MINUTE)
        feed.admit_draft(
            StoragePath(spark, staging_dir),
            label,
            idle_until and to_micros(idle_until - datetime(1970, 1, 1)),
        )
        return feed

    ingest_batch("whole", {1: at(10)}, idle_until=at(20))
    ingest_batch("whole", {1: at(10)}, idle_until=at(20))
    ingest_batch(
        "partly_overdue", {2: at(19), 3: at(19) + timedelta(seconds=1), 4: None}
    )
    feed = ingest_batch("empty", {}, idle_until=at(30))
    ingested = sorted(
        (row["received_at"], row["msg_id"])
        for row in collect_rows(feed.messages.read())
    )
    assert ingested == [
        (at(10), 1),
        (at(19) + timedelta(seconds=1), 3),
        (at(20), None),
        (at(30), None),
    ]
    assert sorted(row["msg_id"] for row in collect_rows(feed.overdue.read())) == [2, 4]

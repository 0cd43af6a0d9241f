"""Parquet tables with atomic appends and upserts, without a table-format library.

Each write creates an immutable directory that is committed with a single rename, so readers and restarted
jobs never see a partial write. Like Spark's streaming checkpoints, this requires a file system with atomic
renames and a single writer per table. Write cost depends on the rows written, not on the table's history.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormlane.operators.versions import get_latest_per_key
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import read_parquet, stream_parquet, write_parquet
from stormlane.sources.schemas import to_struct_type

# Commits are grouped into pages of this size so recent ones can be found without listing the whole log.
COMMITS_PER_PAGE = 500

_METADATA_FILE = "_note.json"
_VERSION_COLUMN = "_version"
# Retain compacted segments for this many more commits so in-flight reads can finish.
_GRACE_COMMITS = 16
_MAX_RECENT_LABELS = 100


class CommitLog:
    """Log of completed writes, each a subdirectory ``page=<page>/commit=<number>-<label>`` with optional metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = StoragePath(spark, path)

    def names(self) -> list[str]:
        """Return all commit names, oldest first."""
        return self._on_pages(slice(None))

    def recent(self) -> list[str]:
        """Return the commit names in the last two pages. These always cover a retried micro-batch."""
        return self._on_pages(slice(-2, None))

    def labelled(self, label: str | None) -> list[str]:
        return [name for name in self.recent() if name.partition("-")[2] == label]

    def latest(self) -> StoragePath | None:
        names = self.recent()
        return self.folder / names[-1] if names else None

    def note(self) -> dict:
        """Return the metadata of the latest commit."""
        latest = self.latest()
        return json.loads(latest and (latest / _METADATA_FILE).read_text() or "{}")

    def next_number(self) -> int:
        names = self.recent()
        return int(names[-1].partition("-")[0].rpartition("=")[2]) + 1 if names else 0

    def next_name(self, label: str | None) -> str:
        commit_number = self.next_number()
        return f"page={commit_number // COMMITS_PER_PAGE:07d}/commit={commit_number:010d}-{label or ''}"

    def add(
        self,
        staging_dir: StoragePath,
        label: str | None = None,
        metadata: Mapping | None = None,
    ) -> StoragePath:
        if metadata is not None:
            (staging_dir / _METADATA_FILE).write_text(json.dumps(metadata))
        name = self.next_name(label)
        (self.folder / name.partition("/")[0]).make_folder()
        commit_dir = self.folder / name
        commit_dir.publish(staging_dir)
        return commit_dir

    def _on_pages(self, page_slice: slice) -> list[str]:
        pages = [name for name in self.folder.children() if name.startswith("page=")][
            page_slice
        ]
        return [
            f"{page}/{name}"
            for page in pages
            for name in (self.folder / page).children()
        ]


class AppendTable:
    """An append-only table. Labels make writes idempotent: a recently committed label is not committed again."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self.path = self.commits.folder.path
        self.schema = to_struct_type(schema).toNullable()
        self.partition_by = partition_by

    def has(self, label: str | None) -> bool:
        return bool(self.commits.labelled(label))

    def append(
        self, df: DataFrame, label: str | None = None, metadata: Mapping | None = None
    ) -> int:
        """Append rows and return the row count.

        ``df`` is evaluated even if the label is already committed, because stateful micro-batches require it.
        """
        with self.commits.folder.draft() as staging_dir:
            conformed_df = df.select(*self.schema.names).to(self.schema)
            row_count = write_parquet(
                conformed_df, staging_dir.path, partition_by=self.partition_by
            )
            if row_count and not self.has(label):
                self.commits.add(staging_dir, label, metadata)
        return row_count

    def read(self, commits: Sequence[str] | None = None) -> DataFrame:
        """Read the given commits, or all by default. Filters on ``partition_by`` columns prune partitions."""
        paths = [
            f"{self.path}/{name}"
            for name in (self.commits.names() if commits is None else commits)
        ]
        return read_parquet(self.spark, paths, self.schema, basePath=self.path).select(
            *self.schema.names
        )

    def read_labelled(self, label: str) -> DataFrame:
        return self.read(self.commits.labelled(label))

    def read_stream(self) -> DataFrame:
        """Read an unpartitioned table as a stream. A commit is never split across micro-batches."""
        self.commits.folder.make_folder()
        return stream_parquet(self.spark, f"{self.path}/page=*/commit=*", self.schema)


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each upsert writes only its own rows, as a segment sorted by key to enable data skipping; reads resolve the
    versions. The newest segments are compacted once there are at least ``merge_width`` of them and none holds
    over half their rows. A large segment is therefore not rewritten until as many rows have changed, and the
    segment count grows logarithmically with the row count. For duplicate keys, the row with the greatest
    ``newest_by`` values is kept, with ties resolved in favor of the later upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        merge_width: int = 8,
    ):
        self.spark = spark
        self.schema = to_struct_type(schema).toNullable()
        self.commits = CommitLog(spark, path)
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.merge_width = merge_width
        self._stored_schema = StructType(list(self.schema)).add(_VERSION_COLUMN, "long")
        # Maps each segment created by this writer to the last commit number that referenced it.
        self._own: dict[StoragePath, int] = {}

    def has(self, label: str | None) -> bool:
        return label is not None and label in self.commits.note().get("labels", [])

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, which must be unique by key. See ``AppendTable`` for label semantics."""
        self._commit(
            df.withColumn(_VERSION_COLUMN, F.lit(self.commits.next_number())), label
        )
        names, sizes = list(segments := self._segments()), list(segments.values())
        for start in range(len(sizes) - self.merge_width + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                self._commit(
                    self._resolved(names[start:], self._stored_schema.names),
                    replacing=names[start:],
                )
                break

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, optionally selecting ``columns``. Key filters are pushed down to the Parquet scan."""
        return self._resolved(
            list(self._segments()), self.schema.names if columns is None else columns
        )

    def superseded(self) -> list[str]:
        """Return the paths of segments that new reads no longer need.

        A writer deletes its own segments; those from earlier runs are left to a retention policy.
        """
        live_segments = self._segments()
        return [
            f"{self.commits.folder.path}/{name}"
            for name in self.commits.names()
            if name not in live_segments
        ]

    def _segments(self) -> dict[str, int]:
        """Return the row count of each live segment by commit name, oldest first."""
        return self.commits.note().get("segments", {})

    def _resolved(self, segments: Sequence[str], columns: Sequence[str]) -> DataFrame:
        paths = [f"{self.commits.folder.path}/{name}" for name in segments]
        df = read_parquet(self.spark, paths, self._stored_schema)
        if len(segments) > 1:
            order_by = [*self.newest_by, _VERSION_COLUMN]
            df = get_latest_per_key(
                df.select(*dict.fromkeys([*self.key, *order_by, *columns])),
                self.key,
                order_by,
            )
        return df.select(*columns)

    def _commit(
        self, df: DataFrame, label: str | None = None, replacing: Sequence[str] = ()
    ) -> None:
        sorted_df = (
            df.select(*self._stored_schema.names)
            .to(self._stored_schema)
            .sortWithinPartitions(*self.key)
        )
        with self.commits.folder.draft() as staging_dir:
            if not (
                row_count := write_parquet(sorted_df, staging_dir.path)
            ) or self.has(label):
                return
            segments = {
                name: size
                for name, size in self._segments().items()
                if name not in replacing
            }
            segments[self.commits.next_name(label)] = row_count
            labels = [*self.commits.note().get("labels", []), label][
                -_MAX_RECENT_LABELS:
            ]
            commit_number = self.commits.next_number()
            self._own[
                self.commits.add(
                    staging_dir, label, {"segments": segments, "labels": labels}
                )
            ] = commit_number
        for segment, last_referenced in list(self._own.items()):
            if segment.path.endswith(tuple(segments)):
                self._own[segment] = commit_number
            elif commit_number - last_referenced > _GRACE_COMMITS:
                segment.withdraw()
                del self._own[segment]

"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss and measures its size.
Every broadcast in this library is checked against that size.
"""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stormlane.session import overridden, get_shuffle_partitions
from stormlane.sources.files import StoragePath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.stormlane.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_WORD_BYTES = 8
# A broadcast is a hash table whose slots and pages grow by doubling. For narrow rows this overhead exceeds the data.
_HASH_ENTRY_BYTES = 96
_RUN_ID = f"stormlane-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_run_folders_lock = threading.Lock()
_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, falling back to a temporary folder in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return _get_local_temp_folder().name


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stormlane-", ignore_cleanup_errors=True)


def _get_run_folder(spark: SparkSession) -> str:
    """Return this run's subfolder of the shared folder, which is created on first use and deleted on exit."""
    path = f"{get_shared_folder(spark)}/{_RUN_ID}"
    with _run_folders_lock:
        if path not in _run_folders:
            StoragePath(spark, path).make_temporary_folder()
            _run_folders.add(path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the run, or the enclosing ``short_lived`` block, ends."""
    return f"{_scope.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Scope a scratch folder to a ``with`` block and delete it on exit, so micro-batches leave no files behind."""
    with StoragePath(
        spark, new_scratch_path(spark, "scope")
    ).made_for_block() as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate result with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes + self.count * _HASH_ENTRY_BYTES <= get_broadcast_threshold(
            self.rows.sparkSession
        )

    def narrowed(self, df: DataFrame) -> MaterializedTable:
        """Wrap a filter or projection of this table, keeping the original size as an upper bound."""
        return MaterializedTable(df, self.count, self.bytes)


def materialize(
    df: DataFrame, label: str, read_by: SparkSession | None = None
) -> MaterializedTable:
    """Write ``df`` to the shared folder, collecting size metrics in the same pass.

    The result is read back with the ``read_by`` session, which defaults to the DataFrame's own.
    """
    spark = read_by or df.sparkSession
    return _materialize_at(spark, df, new_scratch_path(spark, label))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> MaterializedTable:
    """Materialize the result of ``build_df`` and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, label)
    with short_lived(spark), eager_shuffle_cleanup(spark):
        return _materialize_at(spark, build_df(), path)


def _materialize_at(spark: SparkSession, df: DataFrame, path: str) -> MaterializedTable:
    observation = Observation()
    metric_exprs = F.count("*").alias("count"), F.sum(
        _estimate_row_bytes(df.schema)
    ).alias("bytes")
    df.observe(observation, *metric_exprs).write.parquet(path)
    metrics = observation.get
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path),
        metrics["count"],
        metrics["bytes"] or 0,
    )


def materialize_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Write ``df`` to the shared folder bucketed by ``key``, so joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"stormlane_{uuid.uuid4().hex}"
    df.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. After the drop, the plan retains the bucket spec and the files remain.
        spark.sql(f"DROP TABLE {table_name}")


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Return a context in which Spark deletes each result's shuffle files as soon as the result is written."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed row size: one word per value, plus string, binary and array contents."""
    total = F.lit(_WORD_BYTES * (1 + _count_words(schema))).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            length = F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
            total += length * _WORD_BYTES * _count_words(field.dataType.elementType)
    return total


def _count_words(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 1 + sum(_count_words(field.dataType) for field in data_type)
    return 1

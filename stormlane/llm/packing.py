"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are final. Underfilled bins from several groups are repacked as items at the next level of a tree, until
one group remains. Only ids and lengths are shuffled during packing; chunks are joined to their placements at the end.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    segment_positions,
    slice_text_batches,
)
from stormlane.llm.expressions import select_id_and_text
from stormlane.llm.tokenizing import DocumentTokenizer
from stormlane.scratch import materialize
from stormlane.session import overridden, register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_CAPACITY = 2048
GROUP_SIZE = 16_384
FAN_IN = 8
MIN_FILL_RATIO = 0.99

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, packed_ids binary"
_PACKED_SCHEMA = "item long, group long, bin long, offset long, residual long"


def chunk_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and little-endian 32-bit ``packed_ids``.
    Only documents longer than the capacity are split, and every chunk but the first is full. Null or empty text
    produces one chunk containing the end-of-text id. Rows are chunked independently, regardless of id. Other columns
    are dropped.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            chunk_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = segment_positions(chunk_counts)
            lengths = np.where(
                chunk_indices == 0,
                (np.diff(offsets)[row_indices] - 1) % capacity + 1,
                capacity,
            )
            chunk_offsets = lengths_to_offsets(lengths)
            columns = (
                batch["doc_id"].take(row_indices),
                chunk_indices.astype(np.int32),
                chunk_offsets[:-1] - offsets[row_indices],
                lengths,
            )
            yield pa.record_batch(
                [*columns, to_binary_array(ids, chunk_offsets)],
                ["doc_id", "piece", "start", "length", "packed_ids"],
            )

    return select_id_and_text(documents).mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_size: int = GROUP_SIZE,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, overwriting those columns if present.

    Sequences are contiguous from offset 0 and at most ``capacity`` long. Every row is placed, including duplicates.
    A null or negative length is treated as 0, and a row longer than the capacity gets its own sequence. Ties in
    length are broken by input order.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must lie between 2 and group_size.")
    nested = items.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    with overridden(
        items.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        materialized = materialize(
            nested.withColumn("item", F.monotonically_increasing_id()), "items"
        )
    num_groups = max(1, math.ceil(materialized.count / group_size))
    length = F.greatest("row.length", F.lit(0)).cast("long")
    grouped_items = materialized.rows.select(
        "item",
        length.alias("length"),
        F.pmod(F.xxhash64("item"), num_groups).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _best_fit_decreasing(group, capacity, passed_up=group_size // fan_in)

    def assign_bins(level_items: DataFrame, num_groups: int) -> DataFrame:
        packed = materialize(
            level_items.groupBy("group").applyInArrow(pack_group, _PACKED_SCHEMA),
            "bins",
        ).rows
        if num_groups == 1:
            return packed.select("item", "bin", "offset")
        parent_group = F.floor(F.col("group") / fan_in).alias("group")
        residuals = packed.dropna(subset="residual").select(
            "item", F.col("residual").alias("length"), parent_group
        )
        reassignments = assign_bins(residuals, math.ceil(num_groups / fan_in)).toDF(
            "bin", "moved_to", "shift"
        )
        offset = F.col("offset") + F.coalesce("shift", F.lit(0))
        joined = packed.join(reassignments, "bin", "left")
        return joined.select(
            "item", F.coalesce("moved_to", "bin").alias("bin"), offset.alias("offset")
        )

    return materialized.rows.join(
        assign_bins(grouped_items, num_groups), "item"
    ).select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``packed_ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "packed_ids"))
    ).alias("pieces")
    packed_ids = F.aggregate(
        "pieces.packed_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    output_columns = {
        "packed_ids": packed_ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return sequences.withColumns(output_columns).drop("pieces")


def _best_fit_decreasing(items: pa.Table, capacity: int, passed_up: int) -> pa.Table:
    """Place each item, longest first, in the fullest bin that fits it. A bin's id is the id of its first item.

    If a bin should be repacked, its first item's ``residual`` is the bin's total length. Best fit leaves at most one
    bin half empty, and no two other bins fit together, so only the ``passed_up`` emptiest bins are worth repacking
    at the next level.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    bins_by_free_space: list[tuple[int, int]] = []
    bins, offsets = [], []
    for row, length in enumerate(items["length"].to_pylist()):
        best_index = bisect.bisect_left(bins_by_free_space, (length, 0))
        free_space, first_row = (
            bins_by_free_space.pop(best_index)
            if best_index < len(bins_by_free_space)
            else (capacity, row)
        )
        bisect.insort(bins_by_free_space, (free_space - length, first_row))
        bins.append(first_row)
        offsets.append(capacity - free_space)
    residuals = np.full(len(items), -1)
    for free_space, first_row in bins_by_free_space[-passed_up:]:
        if capacity - free_space < MIN_FILL_RATIO * capacity:
            residuals[first_row] = capacity - free_space
    columns = (
        items["item"],
        items["group"],
        items["item"].take(bins),
        offsets,
        pa.array(residuals, mask=residuals < 0),
    )
    return pa.table(list(columns), ["item", "group", "bin", "offset", "residual"])

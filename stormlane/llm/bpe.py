"""Distributed byte-level BPE that encodes each distinct word once.

1. Texts are split into pre-tokens (words). Each block of documents is dictionary-encoded into its distinct words
   and a dictionary index (``slot``) per position. This limits skew: even the most frequent word is one row per block.
2. The words of all blocks are shuffled and deduplicated, and each distinct word is encoded once.
3. The token ids are joined back to each block's words, and each block reassembles its documents by position. Blocks
   are stored in a bucketed table, so the corpus itself is never shuffled.

Decoding joins the token ids to the vocabulary table.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from stormlane.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    concat_lists_by_segment,
    to_list_array,
    slice_text_batches,
    split_at_pre_token_boundaries,
)
from stormlane.llm.expressions import select_id_and_text
from stormlane.llm.merges import BpeMerger
from stormlane.llm.pre_tokens import splitter
from stormlane.llm.tokenizing import read_vocabulary
from stormlane.scratch import eager_shuffle_cleanup, materialize, materialize_bucketed
from stormlane.session import overridden, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 32 * 1024 * 1024

_RUNS_PER_BATCH = 50_000
# Joining the ids back is the largest shuffle. Process one hash partition of the words per pass to cut peak disk usage.
_JOIN_PASSES = 2
# Per-row overhead far exceeds the cost of a broadcast lookup, so decoding joins this many ids per row.
_IDS_PER_RUN = 12
# One slice of a block: document ids, each document's start offset, and the compressed slot of every position.
_SLICE_TYPE = pa.struct(
    {
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int32()),
        "slots": pa.binary(),
    }
)
_SLICES_PER_BLOCK = 16
_BLOCKS_SCHEMA = "slices array<struct<doc_ids: array<long>, offsets: array<int>, slots: binary>>, words array<string>"
_ENCODED_SCHEMA = "doc_id long, ids array<int>, packed_ids binary"


def load_ranks(path: str) -> pa.Table:
    """Load a table of ``id`` and ``token`` bytes from a rank file with one Base64 token and its rank per line."""
    fields = read_vocabulary(path).split()
    tokens = [base64.b64decode(token) for token in fields[::2]]
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(f"{path} does not have a token for every byte.")
    return pa.table(
        {
            "id": pa.array(map(int, fields[1::2]), pa.int32()),
            "token": pa.array(tokens, pa.binary()),
        }
    )


def encode(
    documents: DataFrame, ranks: pa.Table, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode each row into ``doc_id``, ``ids`` and ``packed_ids`` (the ids as little-endian uint32 bytes).

    Null or empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded normally, and other
    columns are dropped. Words and texts may have any length; a task holds about ``block_bytes`` of text, or one
    document if that is larger.
    """
    spark = documents.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    id_dtype = np.min_scalar_type(ranks["id"].to_numpy().max())

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = BpeMerger(broadcast_ranks.value)
        for batch in batches:
            ids = merger.encode(batch["word"])
            yield batch.append_column(
                "ids",
                to_binary_array(
                    ids.values.to_numpy().astype(id_dtype), ids.offsets.to_numpy()
                ),
            )

    def filter_partition(df: DataFrame, partition: int) -> DataFrame:
        return df.where(F.pmod(F.xxhash64("word"), _JOIN_PASSES) == partition)

    build_blocks = functools.partial(
        _iter_blocks, pattern=splitter(), block_bytes=block_bytes
    )
    raw_blocks = select_id_and_text(documents).mapInArrow(build_blocks, _BLOCKS_SCHEMA)
    with eager_shuffle_cleanup(spark), overridden(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        blocks = materialize_bucketed(
            raw_blocks.withColumn("block", F.monotonically_increasing_id()),
            "block",
            "blocks",
        )
        words = blocks.select("block", F.posexplode("words").alias("slot", "word"))
        distinct_words = words.select("word").distinct()
        encoded = materialize(
            distinct_words.mapInArrow(encode_words, "word string, ids binary"), "words"
        ).rows
        joins = (
            filter_partition(words, n)
            .join(filter_partition(encoded, n), "word")
            .drop("word")
            for n in range(_JOIN_PASSES)
        )
        block_token_ids = functools.reduce(
            DataFrame.union, (materialize(joined, "block-ids").rows for joined in joins)
        )
    cogrouped = (
        blocks.drop("words").groupBy("block").cogroup(block_token_ids.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, token_ids: _reassemble_documents(block, token_ids, id_dtype),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, ranks: pa.Table) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated token bytes.

    Other columns and duplicate rows are preserved. A null or empty array decodes to empty bytes, and a null or
    unknown id to the Unicode replacement character. The vocabulary is broadcast, so the joins preserve token order
    and rows are reassembled without a shuffle.
    """
    passthrough_schema = encoded.drop("ids", "decoded").schema
    row = F.struct(
        F.lit(True), *(encoded[f"`{name}`"] for name in passthrough_schema.names)
    )
    ids, start = F.col("ids"), F.col("start")
    starts = F.sequence(
        F.lit(0), F.greatest(F.array_size(ids) - 1, F.lit(0)), F.lit(_IDS_PER_RUN)
    )
    runs = encoded.select(row.alias("row"), ids).withColumn("start", F.explode(starts))
    vocabulary = encoded.sparkSession.createDataFrame(ranks)
    tokens = []
    for n in range(_IDS_PER_RUN):
        token_lookup = F.broadcast(vocabulary.toDF(f"id_{n}", f"token_{n}"))
        runs = runs.join(
            token_lookup, F.get(ids, start + n) == F.col(f"id_{n}"), "left"
        )
        unknown_token = F.when(
            start + n < F.array_size(ids), "\N{REPLACEMENT CHARACTER}".encode()
        )
        tokens.append(F.coalesce(f"token_{n}", unknown_token, F.lit(b"")))
    joined = runs.select(
        F.when(start == 0, F.col("row")).alias("opens"),
        F.concat(*tokens).alias("token"),
    )
    return joined.mapInArrow(
        _concatenate_tokens,
        StructType([*passthrough_schema, StructField("decoded", BinaryType())]),
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], pattern: re.Pattern, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches, block_bytes // _SLICES_PER_BLOCK):
        buffer.append(
            (
                pa.concat_arrays([batch["doc_id"]]),
                *split_at_pre_token_boundaries(batch["text"]),
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(pattern, *zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_block(pattern, *zip(*buffer))
    # The worker outlives the task and would otherwise retain a block's worth of freed memory.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def _build_block(
    pattern: re.Pattern, doc_ids: tuple, parts: tuple, offsets: tuple
) -> pa.RecordBatch:
    """Build one block row from slices of texts already split into parts, running the regex once per distinct part."""
    parts = pa.chunked_array(parts).unify_dictionaries().chunks
    distinct_parts = parts[0].dictionary
    pre_tokens = pa.concat_arrays(
        [
            pa.array(
                map(
                    pattern.findall, distinct_parts[start : start + 10_000].to_pylist()
                ),
                pa.list_(pa.string()),
            )
            for start in range(0, len(distinct_parts) + 1, 10_000)
        ]
    )
    words = pre_tokens.flatten().dictionary_encode()
    part_counts = sum(
        np.bincount(slice_parts.indices, minlength=len(distinct_parts))
        for slice_parts in parts
    )
    frequencies = np.bincount(
        words.indices, np.repeat(part_counts, pre_tokens.value_lengths())
    )
    # Assign the lowest slots to frequent words so that most high bytes are zero and compress well.
    frequency_order = np.argsort(-frequencies)
    slots_by_part = to_list_array(
        np.argsort(frequency_order).astype("<u4")[words.indices],
        pre_tokens.offsets.to_numpy(),
    )

    def encode_slice(
        doc_ids: pa.Array, slice_parts: pa.DictionaryArray, offsets: np.ndarray
    ) -> dict:
        slots = concat_lists_by_segment(
            slots_by_part.take(slice_parts.indices), offsets
        )
        compressed_slots = zstandard.compress(
            slots.values.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )
        return {
            "doc_ids": doc_ids.to_pylist(),
            "offsets": slots.offsets.to_numpy(),
            "slots": compressed_slots,
        }

    slices = pa.array(
        [list(map(encode_slice, doc_ids, parts, offsets))], pa.list_(_SLICE_TYPE)
    )
    sorted_words = words.dictionary.take(frequency_order)
    return pa.record_batch(
        {
            "slices": slices,
            "words": to_list_array(sorted_words, np.array([0, len(sorted_words)])),
        }
    )


def _reassemble_documents(
    block: pa.Table, words: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    id_bytes, byte_offsets = get_bytes_and_offsets(
        words.sort_by("slot")["ids"].combine_chunks()
    )
    ids_by_slot = to_list_array(
        id_bytes.view(id_dtype).astype("<i4"), byte_offsets // id_dtype.itemsize
    )
    batches = []
    for block_slice in block["slices"][0].values:
        byte_planes = np.frombuffer(
            zstandard.decompress(block_slice["slots"].as_buffer()), np.uint8
        ).reshape(4, -1)
        ids = concat_lists_by_segment(
            ids_by_slot.take(byte_planes.T.ravel().view("<u4")),
            block_slice["offsets"].values.to_numpy(),
        )
        packed_ids = to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
        batches.append(
            pa.record_batch(
                {
                    "doc_id": block_slice["doc_ids"].values,
                    "ids": ids,
                    "packed_ids": packed_ids,
                }
            )
        )
    return pa.Table.from_batches(batches)


def _concatenate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the tokens of each original row. A non-null ``opens`` marks the start of a row."""
    buffer, buffered_runs = [], 0
    for batch in batches:
        if (
            buffered_runs >= _RUNS_PER_BATCH
            and (row_start := batch["opens"].is_valid().index(True).as_py()) >= 0
        ):
            yield _assemble_rows([*buffer, batch[:row_start]])
            buffer = []
            buffered_runs = 0
            batch = batch[row_start:]
        buffer.append(batch)
        buffered_runs += len(batch)
    if buffered_runs:
        yield _assemble_rows(buffer)


def _assemble_rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    tokens = pa.concat_batches(batches)
    data, offsets = get_bytes_and_offsets(tokens["token"])
    is_row_start = tokens["opens"].is_valid().to_numpy(zero_copy_only=False)
    passthrough = pa.RecordBatch.from_struct_array(tokens["opens"].drop_null())
    return passthrough.append_column(
        "decoded", to_binary_array(data, offsets[np.append(is_row_start, True)])
    ).remove_column(0)

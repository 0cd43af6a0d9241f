"""Read and write compressed token id shards with random access to individual documents.

Shards use the Zstandard seekable format, so ``zstd -d`` decompresses one into raw little-endian token ids::

    one independent frame per document
    index (a skippable frame): bytes per token id, and each document's id
    seek table: compressed size, uncompressed size and checksum of every frame above
    footer: frame count, checksum flag and the format's magic number

The ``manifest`` Parquet table in the output directory lists the shards in order. Each task attempt writes uniquely
named files and only successful attempts are added to the manifest, so readers never see partial output from a lost
executor.
"""

from __future__ import annotations

import functools
import itertools
import struct
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    portions,
    slice_text_batches,
)
from stormlane.llm.expressions import nested_literal, select_id_and_text
from stormlane.llm.tokenizing import DocumentTokenizer
from stormlane.operators.ordered import OrderedBlocks
from stormlane.scratch import materialize
from stormlane.session import register_pickle_by_value, get_shuffle_partitions
from stormlane.sources.files import StoragePath

register_pickle_by_value(__name__)

# Roll over to a new shard once the current one reaches this many tokens or documents.
SHARD_TOKENS = 128 * 1024 * 1024
SHARD_DOCUMENTS = 500_000

# Zstandard magic numbers: two skippable frame types and the seekable format footer.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER, _FOOTER = "<II", "<IBI"
_INDEX_HEADER = "<IIIB"
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_SHARDS_SCHEMA = (
    "file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, packed_ids binary"


def write_token_files(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    directory: str,
    id_bytes: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents and write them to a new directory in ``doc_id`` order, using ``id_bytes`` (2 or 4) per token.

    A null or empty text is written as just the end-of-document token. Null ``doc_id`` values sort first, and rows
    sharing a ``doc_id`` are all written, ordered by text hash. Empty input produces an empty manifest. Other columns
    are ignored. Fails if a token id does not fit in ``id_bytes``.
    """
    target = StoragePath(documents.sparkSession, directory)
    target.make_new_folder()
    filesystem, path = target.in_arrow()
    docs_df = select_id_and_text(documents).withColumn("tie", F.xxhash64("text"))
    docs_df = docs_df.withColumn("copy", F.spark_partition_id()).repartitionByRange(
        "doc_id", "tie", "copy"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_text_batches(batches, min(2 * SLICE_BYTES, shard_tokens))
        encoded_batches = (
            (batch["doc_id"], *tokenizer.encode(batch["text"])) for batch in chunks
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            filename = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.zst"
            with filesystem.open_output_stream(
                f"{path}/{filename}", compression=None
            ) as file:
                stats = _write_shard(
                    file,
                    itertools.chain([first_batch], encoded_batches),
                    id_bytes,
                    shard_tokens,
                )
            yield pa.record_batch(
                {
                    "file": [filename],
                    **{
                        key: pa.array([value], pa.int64())
                        for key, value in stats.items()
                    },
                }
            )

    shards_df = materialize(
        docs_df.sortWithinPartitions("doc_id", "tie").mapInArrow(
            write_partition, _SHARDS_SCHEMA
        ),
        "shards",
    ).rows
    manifest_df = (
        OrderedBlocks.of(shards_df, ["file"]).running_sum("start", "n_tokens").rows
    )
    manifest_df.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
        f"{target.path}/manifest"
    )


def read_token_files(
    spark: SparkSession, directory: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids``.

    ``packed_ids`` holds little-endian 32-bit token ids. If ``doc_ids`` is given, shards are pruned by id range and
    only the requested frames are decompressed; unknown ids return no row. Fails on a frame checksum mismatch.
    """
    (filesystem, path), shards_df = StoragePath(
        spark, directory
    ).in_arrow(), spark.read.parquet(f"{directory}/manifest")
    if doc_ids is not None:
        doc_ids = sorted(doc_ids)
        id_bounds = F.col("first_doc_id"), F.col("last_doc_id")
        shards_df = shards_df.where(
            F.exists(
                nested_literal(doc_ids, "array<long>"),
                lambda doc_id: doc_id.between(*id_bounds),
            )
        )
    repartitioned_df = shards_df.select("file", "start").repartition(
        get_shuffle_partitions(spark)
    )
    return repartitioned_df.mapInArrow(
        functools.partial(_read_shards, files=filesystem, path=path, doc_ids=doc_ids),
        _DOCUMENTS_SCHEMA,
    )


@dataclass(frozen=True)
class ShardReader:
    """Random-access reader for one shard. Opening it reads only the footer, seek table and document index."""

    file: pa.NativeFile
    frames: np.ndarray
    positions: np.ndarray
    doc_ids: pa.Array
    id_bytes: int

    @classmethod
    def open(cls, file: pa.NativeFile) -> ShardReader:
        table_end = file.size() - struct.calcsize(_FOOTER)
        frame_count, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), table_end)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("The shard does not end in a seek table.")
        table_size = frame_count * _SEEK_ENTRY.itemsize
        frames = np.frombuffer(
            file.read_at(table_size, table_end - table_size), _SEEK_ENTRY
        )
        frame_offsets = lengths_to_offsets(frames["stored"])
        index_frame = file.read_at(frames["stored"][-1], frame_offsets[-2])
        _, _, checksum, id_bytes = struct.unpack_from(_INDEX_HEADER, index_frame)
        if checksum != _checksum(index_frame[struct.calcsize(_INDEX_HEADER) - 1 :]):
            raise ValueError(
                "The shard's list of documents does not match its checksum."
            )
        entries = np.frombuffer(
            index_frame, _INDEX_ENTRY, offset=struct.calcsize(_INDEX_HEADER)
        )
        return cls(
            file,
            frames[:-1],
            frame_offsets,
            pa.array(entries["doc_id"].copy(), mask=entries["is_null"]),
            id_bytes,
        )

    def ids(self, frame_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each frame's token ids. Indices must be ascending; adjacent frames are coalesced into one read."""
        for run in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) > 1) + 1
        ):
            start, end = self.positions[[run[0], run[-1] + 1]]
            data = self.file.read_at(end - start, start)
            for frame in run:
                decompressed = zstandard.decompress(
                    data[
                        self.positions[frame]
                        - start : self.positions[frame + 1]
                        - start
                    ]
                )
                if _checksum(decompressed) != self.frames["checksum"][frame]:
                    raise ValueError(
                        f"Document {self.doc_ids[frame]} does not match its checksum."
                    )
                yield np.frombuffer(decompressed, f"<u{self.id_bytes}")


def _write_shard(
    file: pa.NativeFile,
    encoded_batches: Iterator[tuple],
    id_bytes: int,
    shard_tokens: int,
) -> dict[str, int]:
    """Write ``(doc_ids, token_ids, offsets)`` batches until the shard is full, and return its manifest statistics."""
    compress = zstandard.ZstdCompressor(level=3).compress
    frames, doc_ids, token_count = [], [], 0
    for batch_doc_ids, token_ids, offsets in encoded_batches:
        if int(token_ids.max()) >= 256**id_bytes:
            raise ValueError(f"The id {token_ids.max()} does not fit {id_bytes} bytes.")
        uncompressed = to_binary_array(
            token_ids.astype(f"<u{id_bytes}"), offsets
        ).to_pylist()
        compressed = [compress(document) for document in uncompressed]
        file.write(b"".join(compressed))
        frames += zip(
            map(len, compressed), map(len, uncompressed), map(_checksum, uncompressed)
        )
        doc_ids += batch_doc_ids.to_pylist()
        token_count += len(token_ids)
        if token_count >= shard_tokens or len(frames) >= SHARD_DOCUMENTS:
            break
    index_payload = (
        bytes([id_bytes])
        + np.array(
            [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _INDEX_ENTRY
        ).tobytes()
    )
    index_frame = _build_skippable_frame(
        _INDEX_MAGIC, struct.pack("<I", _checksum(index_payload)) + index_payload
    )
    seek_table = np.array([*frames, (len(index_frame), 0, _checksum(b""))], _SEEK_ENTRY)
    footer = struct.pack(_FOOTER, len(seek_table), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
    file.write(
        index_frame
        + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
    )
    first_doc_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    return {
        "n_documents": len(doc_ids),
        "n_tokens": token_count,
        "first_doc_id": first_doc_id,
        "last_doc_id": doc_ids[-1],
    }


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    files: FileSystem,
    path: str,
    doc_ids: list[int] | None,
) -> Iterator[pa.RecordBatch]:
    for manifest_row in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with files.open_input_file(f"{path}/{manifest_row['file']}") as file:
            shard = ShardReader.open(file)
            token_counts = shard.frames["plain"].astype(np.int64) // shard.id_bytes
            starts, selected_frames = manifest_row["start"] + lengths_to_offsets(
                token_counts
            ), np.arange(len(token_counts))
            if doc_ids is not None:
                selected_frames = np.flatnonzero(
                    pc.is_in(shard.doc_ids, pa.array(doc_ids, pa.int64()))
                )
            for chunk in portions(token_counts[selected_frames], SLICE_BYTES):
                frame_indices = selected_frames[chunk]
                token_ids = np.concatenate(list(shard.ids(frame_indices)), dtype="<u4")
                columns = (
                    shard.doc_ids.take(frame_indices),
                    starts[frame_indices],
                    token_counts[frame_indices],
                )
                packed_ids = to_binary_array(
                    token_ids, lengths_to_offsets(token_counts[frame_indices])
                )
                yield pa.record_batch(
                    [*columns, packed_ids],
                    ["doc_id", "start", "n_tokens", "packed_ids"],
                )


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFF_FFFF

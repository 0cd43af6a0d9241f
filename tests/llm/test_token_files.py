"""Test token file round trips, the on-disk format, and random access to individual documents."""

import io
import itertools
import random
import shutil
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PySparkException

from stormlane.llm.token_files import ShardReader, read_token_files, write_token_files
from stormlane.llm.tokenizing import DocumentTokenizer, vocabulary_path
from tests.llm.brute_force import EDGE_CASE_TEXTS, pack_token_ids, token_ids
from tests.llm.support import to_multiset, make_documents_df, prose

VOCABULARY_FILE = "word_bpe_49k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(random.Random(size), size) for size in range(1, 300, 7)),
]
# Listed in the expected write order.
ROWS = [
    (None, "no id"),
    *[(-9, "repeated")] * 2,
    *((3 * n, text) for n, text in enumerate(TEXTS)),
]
TOKEN_IDS = [[*token_ids(VOCABULARY_FILE, text), 1] for _, text in ROWS]
EXPECTED = [
    (doc_id, offset, len(ids), pack_token_ids(ids))
    for (doc_id, _), ids, offset in zip(
        ROWS, TOKEN_IDS, itertools.accumulate(map(len, TOKEN_IDS), initial=0)
    )
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(spark, vocabulary_path(VOCABULARY_FILE), end_id=1)


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        make_documents_df(spark, ROWS[::-1]), tokenizer, str(path), shard_tokens=2000
    )
    return path


def test_round_trip_orders_by_doc_id(spark, folder):
    assert to_multiset(read_token_files(spark, str(folder))) == to_multiset(EXPECTED)


def test_standard_zstd_decoder_reads_raw_token_ids(folder):
    shards = sorted(folder.glob("*.zst"))
    stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(shards) > 3 and np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for ids in TOKEN_IDS for token_id in ids
    ]


def test_reads_only_requested_frames_and_detects_corruption(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    first_shard = min(copy_dir.glob("*.zst"))
    # Corrupt the last byte of the second document, and add an orphaned file like one left by a failed task.
    data = bytearray(first_shard.read_bytes())
    data[ShardReader.open(pa.BufferReader(bytes(data))).positions[2] - 1] ^= 1
    first_shard.write_bytes(data)
    (copy_dir / "0000000-000000-abandoned.zst").write_bytes(data[:50])
    requested_ids = {0, 12, 90, 1, 10**9}
    assert to_multiset(
        read_token_files(spark, str(copy_dir), requested_ids)
    ) == to_multiset(row for row in EXPECTED if row[0] in requested_ids)
    with pytest.raises(PySparkException, match="-9 does not match its checksum"):
        read_token_files(spark, str(copy_dir), [-9]).collect()


def test_reader_ignores_partial_output_of_failed_tasks(spark, tokenizer, tmp_path):
    batch_sizes = []

    def flaky_encode(texts):
        batch_sizes.append(len(texts))
        if len(batch_sizes) == 2 and TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")
        return tokenizer.encode(texts)

    write_token_files(
        make_documents_df(spark, ROWS),
        SimpleNamespace(encode=flaky_encode),
        f"{tmp_path}/ids",
        shard_tokens=2000,
    )
    assert (
        len(list(tmp_path.glob("ids/*.zst")))
        > spark.read.parquet(f"{tmp_path}/ids/manifest").count()
    )
    assert to_multiset(read_token_files(spark, f"{tmp_path}/ids")) == to_multiset(
        EXPECTED
    )


def test_large_token_ids_require_four_bytes(spark, tokenizer, tmp_path):
    large_id_tokenizer = DocumentTokenizer(tokenizer.shared, end_id=70_000)
    documents_df = make_documents_df(spark, [(1, "")])
    write_token_files(documents_df, large_id_tokenizer, f"{tmp_path}/wide", id_bytes=4)
    assert read_token_files(
        spark, f"{tmp_path}/wide"
    ).first().packed_ids == pack_token_ids([70_000])
    with pytest.raises(PySparkException, match="does not fit"):
        write_token_files(documents_df, large_id_tokenizer, f"{tmp_path}/narrow")


def test_writes_empty_input_and_rejects_existing_directory(spark, tokenizer, tmp_path):
    write_token_files(make_documents_df(spark, []), tokenizer, f"{tmp_path}/empty")
    assert read_token_files(spark, f"{tmp_path}/empty").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), tokenizer, str(tmp_path))

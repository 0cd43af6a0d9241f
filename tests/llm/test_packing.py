"""Test chunking against whole-document tokenization, and sequence packing against its lower bound."""

import itertools
import math
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from stormlane.llm import packing
from stormlane.llm.tokenizing import DocumentTokenizer, vocabulary_path
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(spark, vocabulary_path(VOCABULARY_FILE), end_id=0)


def items(spark, lengths):
    return with_conflicting_columns(
        make_df(spark, {"length": "bigint"}, ({"length": length} for length in lengths))
    )


def get_sequence_lengths(packed_df):
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps."""
    end_offsets = {}
    for sequence_id, offset, length in (
        packed_df.select("sequence_id", "offset", "length")
        .sort("offset", "length")
        .collect()
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + max(length or 0, 0)
    return sorted(end_offsets.values())


def test_chunking_and_packing_preserve_token_ids(spark, tokenizer):
    rng = random.Random(7)
    rows = make_edge_case_documents(
        [
            *(prose(rng, rng.randrange(1, 90)) for _ in range(40)),
            " a" * 63,
            " a" * 64,
            " a" * 127,
        ]
    )
    expected = []
    for doc_id, text in rows:
        ids = [*token_ids(VOCABULARY_FILE, text), 0]
        chunk_bounds = itertools.pairwise([0, *range(len(ids), 0, -64)[::-1]])
        expected += [
            (doc_id, n, start, end - start, pack_token_ids(ids[start:end]))
            for n, (start, end) in enumerate(chunk_bounds)
        ]
    packed_df = packing.pack(
        packing.chunk_documents(make_documents_df(spark, rows), tokenizer, 64), 64
    )
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)
    assert max(get_sequence_lengths(packed_df)) == 64
    assembled_chunks = [
        (doc_id, row.packed_ids[4 * start : end and 4 * end])
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    ]
    assert to_multiset(assembled_chunks) == to_multiset(
        (chunk[0], chunk[-1]) for chunk in expected
    )


@pytest.mark.parametrize(("group_size", "waste"), [(10_000, 0.002), (100, 0.03)])
def test_packing_is_close_to_lower_bound(spark, group_size, waste):
    rng = random.Random(8)
    lengths = [min(2048, int(rng.expovariate(1 / 500)) + 1) for _ in range(3000)]
    packed_df = packing.pack(items(spark, lengths), group_size=group_size, fan_in=4)
    assert to_multiset(packed_df.select("length", "item")) == to_multiset(
        (length, "theirs") for length in lengths
    )
    assert max(get_sequence_lengths(packed_df)) <= 2048 and len(
        get_sequence_lengths(packed_df)
    ) <= math.ceil((1 + waste) * sum(lengths) / 2048)


def test_tree_merge_combines_underfull_bins_across_groups(spark):
    assert get_sequence_lengths(
        packing.pack(items(spark, [1] * 200), 200, group_size=8, fan_in=2)
    ) == [200]


def test_unmergeable_bins_are_unchanged(spark):
    assert (
        get_sequence_lengths(
            packing.pack(items(spark, [60] * 100), 100, group_size=8, fan_in=4)
        )
        == [60] * 100
    )


def test_handles_edge_case_lengths_and_empty_input(spark, tokenizer):
    assert get_sequence_lengths(
        packing.pack(items(spark, [None, -3, 0, 10, 25]), 10)
    ) == [10, 25]
    assert packing.pack(
        packing.chunk_documents(make_documents_df(spark, []), tokenizer)
    ).isEmpty()


def test_full_word_cache_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr("stormlane.llm.tokenizing._MEMORY_BYTES", 2000)
    tokenizer = DocumentTokenizer.load(
        spark, vocabulary_path(VOCABULARY_FILE), end_id=0
    )
    rng = random.Random(9)
    for text in (prose(rng, 200) for _ in range(5)):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == [
            *token_ids(VOCABULARY_FILE, text),
            0,
        ]


def test_encodes_whole_text_when_tokens_can_span_split_boundaries(spark, tmp_path):
    whitespace_tokenizer = Tokenizer(
        models.WordLevel({"?": 1, "a": 2, "a.": 3}, unk_token="?")
    )
    whitespace_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    whitespace_tokenizer.save(f"{tmp_path}/words.json")
    ids, _ = DocumentTokenizer.load(spark, f"{tmp_path}/words.json", end_id=0).encode(
        pa.array(["a a.", ""])
    )
    assert ids.tolist() == [2, 3, 0, 0]

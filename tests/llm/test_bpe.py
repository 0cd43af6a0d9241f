"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlane.llm import bpe
from stormlane.llm.arrays import split_at_pre_token_boundaries
from stormlane.llm.merges import BpeMerger
from stormlane.llm.pre_tokens import splitter
from stormlane.llm.tokenizing import vocabulary_path
from stormlane.session import overridden
from tests.llm.brute_force import RANK_FILE, pack_token_ids, rank_encoding
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(vocabulary_path(RANK_FILE))


@pytest.mark.parametrize("block_bytes", [800, bpe.BLOCK_BYTES])
def test_encode_matches_tiktoken_and_round_trips(spark, ranks, block_bytes):
    rng = random.Random(1)
    rows = make_edge_case_documents(
        [*(prose(rng, 60) for _ in range(30)), prose(rng, 120_000)]
    )
    encoded_df = bpe.encode(make_documents_df(spark, rows), ranks, block_bytes)
    expected = [
        (doc_id, rank_encoding().encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, ids, pack_token_ids(ids)) for doc_id, ids in expected
    )
    decoded_df = bpe.decode(encoded_df.drop("packed_ids"), ranks)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_pre_tokenization_matches_tiktoken_for_recently_assigned_code_points(
    spark, ranks
):
    # A contraction is a single pre-token after a letter or number, but not after a symbol or unassigned code point.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode + 1, 97),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[n::40])
        for n in range(40)
    ]
    encoded_df = bpe.encode(make_documents_df(spark, enumerate(texts)), ranks).drop(
        "packed_ids"
    )
    assert to_multiset(encoded_df) == to_multiset(
        enumerate(map(rank_encoding().encode_ordinary, texts))
    )


def test_only_words_are_shuffled(spark, ranks, as_on_a_cluster):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, [(1, "a b")]), ranks), ranks
    )
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("stormlane_")
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), ranks), ranks).isEmpty()


def test_decode_replaces_unknown_ids_and_preserves_other_columns(spark, ranks):
    hello_ids = rank_encoding().encode_ordinary("hello there")
    df = spark.sql(
        f"VALUES (1, array{tuple(hello_ids)}), (2, NULL), (2, array()), (3, array(-1, NULL)) AS t(id, ids)"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        decoded_df = bpe.decode(with_conflicting_columns(df), ranks).select(
            "id", "row", "`a.b`", "decoded"
        )
        expected = [(1, "hello there"), (2, ""), (2, ""), (3, "��")]
        assert to_multiset(decoded_df) == to_multiset(
            (row_id, "theirs", "theirs", text.encode()) for row_id, text in expected
        )


@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.text("aabehnrté好", min_size=1, max_size=90), min_size=1, max_size=20)
)
def test_vectorized_and_heap_merges_match_tiktoken(ranks, words):
    words = [*words, words[0] * 70]
    assert BpeMerger(ranks).encode(pa.array(words)).to_pylist() == [
        rank_encoding().encode_ordinary(w) for w in words
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("as't1.,é  \n\t  \u3000\x85\x1c", max_size=30))
def test_splitting_preserves_pre_tokens(text):
    pre_tokenize = splitter().findall
    segments, _ = split_at_pre_token_boundaries(pa.array([text]))
    assert [
        pre_token
        for segment in segments.to_pylist()
        for pre_token in pre_tokenize(segment)
    ] == pre_tokenize(text)


def test_load_ranks_rejects_incomplete_byte_coverage(tmp_path):
    (tmp_path / "few").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        bpe.load_ranks(f"{tmp_path}/few")

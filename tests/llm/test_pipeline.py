"""Test the corpus pipeline on synthetic documents, and the queries on the smallest sample datasets."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stormlane.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import pack_token_ids, sha256
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    junk,
    make_edge_case_documents,
    prose,
)
from tests.support import make_arrow_table, data_dir, read_raw_rows

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
RNG = random.Random(18)
CLEAN_TEXTS = [prose(RNG, 900 if n < 2 else 150) for n in range(80)]
JUNK_TEXTS = [junk(RNG, 150) for _ in range(20)]
# Texts with doubled words pass the rule-based filter, so only the classifier can catch them.
REPETITIVE_TEXTS = [
    " ".join(f"{word} {word}" for word in prose(RNG, 80).split()) for _ in range(10)
]
# The email address is fake.
PII_TEXT = f"{prose(RNG, 100)} Ask ann@example.com."
TEXTS = [
    *CLEAN_TEXTS,
    *JUNK_TEXTS,
    *REPETITIVE_TEXTS,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} More.",
    PII_TEXT,
    "Too short.",
    None,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": n, "text": text, "n_chars": text and len(text)}
        for n, text in enumerate(TEXTS)
    ]
    labels = [
        {"doc_id": n, "quality": int(n < len(CLEAN_TEXTS))} for n in range(0, 110, 2)
    ]
    pq.write_table(make_arrow_table(DOCUMENT_SCHEMA, rows), path / "documents.parquet")
    pq.write_table(
        make_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        path / "labels.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def sample():
    return {
        row["doc_id"]: row["text"]
        for row in read_raw_rows(data_dir("sf0.001"), "documents")
    }


def test_each_stage_produces_expected_output(spark, folder, tmp_path):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert dict(docs_df.dtypes) == DOCUMENT_SCHEMA
        dropped_ids.append(
            {row.doc_id for row in input_df.join(docs_df, "doc_id", "anti").collect()}
        )
    assert dropped_ids == [
        {*range(80, 100), 113, 114},
        set(range(100, 110)),
        {110, 111},
        set(),
    ]
    redacted_text = PII_TEXT.replace("ann@example.com", "[EMAIL]")
    expected = {**dict(enumerate(CLEAN_TEXTS)), 112: redacted_text}
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
    packed_ids_by_doc = defaultdict(bytes)
    for chunk in corpus_pipeline.run(spark, folder).sort("piece").collect():
        packed_ids_by_doc[chunk.doc_id] += chunk.packed_ids
    assert packed_ids_by_doc == {
        doc_id: pack_token_ids([*brute_force.token_ids("byte_bpe_50k.json", text), 0])
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_documents_df(spark, make_edge_case_documents(CLEAN_TEXTS[:20]))
    result_df = stage(spark, docs_df, folder)
    assert {7 * n - 20 for n in range(20)} <= {
        row.doc_id for row in result_df.collect()
    }
    assert result_df.columns == docs_df.columns or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.personal_data_spans, queries.quality_rule_verdicts]
)
def test_pii_and_quality_rule_plans_have_no_python_udfs_or_shuffles(
    spark, folder, query
):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


def test_bpe_round_trip(spark, sample):
    ids_by_doc = {
        doc_id: brute_force.rank_encoding().encode_ordinary(text)
        for doc_id, text in sample.items()
    }
    expected = (
        (
            doc_id,
            len(ids_by_doc[doc_id]),
            sha256(pack_token_ids(ids_by_doc[doc_id])),
            sha256(text.encode()),
        )
        for doc_id, text in sample.items()
    )
    assert to_multiset(
        queries.bpe_round_trip(spark, data_dir("sf0.001"))
    ) == to_multiset(expected)


def test_simhash_components(spark, sample):
    result_df = queries.simhash_components(spark, data_dir("sf0.001")).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{brute_force.simhash(text):016x}") for doc_id, text in sample.items()
    )


def test_personal_data_spans(spark, folder):
    expected_spans = f"email:{len(PII_TEXT) - 16}:{len(PII_TEXT) - 1}"
    result_df = queries.personal_data_spans(spark, folder).where("doc_id IN (112, 114)")
    assert to_multiset(result_df) == to_multiset(
        [
            (112, 1, 0, 0, 0, sha256(expected_spans.encode()), expected_spans),
            (114, 0, 0, 0, 0, sha256(b""), ""),
        ]
    )


def test_token_file_round_trip(spark, sample):
    result_df = queries.token_file_round_trip(spark, data_dir("sf0.001")).select(
        "doc_id", "ids_crc32"
    )
    ids_by_doc = {
        doc_id: [*brute_force.token_ids("word_bpe_49k.json", text), 1]
        for doc_id, text in sample.items()
    }
    assert to_multiset(result_df) == to_multiset(
        (doc_id, zlib.crc32(pack_token_ids(ids_by_doc[doc_id]))) for doc_id in sample
    )


def test_line_quality_accuracy_on_held_out_split(spark):
    labels_by_doc = {
        row["doc_id"]: row["quality"]
        for row in read_raw_rows(data_dir("sf0.01"), "labels")
    }
    scored_rows = queries.line_quality_scores(spark, data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    is_correct = [
        row.predicted == labels_by_doc[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels_by_doc
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)

"""Test PII detection and redaction against reference regexes and hand-labeled texts. All addresses and numbers are fake."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlane.llm import personal_data
from stormlane.llm.boosting import BoostedTrees
from stormlane.llm.personal_examples import EXAMPLE_COUNT, generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
)

REDACTIONS = {
    "Mail 😀 ann.lee@mail.example.com or 10.0.0.255.": "Mail 😀 [EMAIL] or [IP].",
    "\ufeffpay 4111 1111 1111 1111\ufeff now": "\ufeffpay [CARD]\ufeff now",
    "élodie.7@example.fr": "[EMAIL]",
    "write to maria [at] example [dot] com today": "write to [EMAIL] today",
    "from 2001:db8:85a3::8a2e:370 on": "from [IP] on",
    "Call (212) 555-0187, or 212-555-0143.": "Call [PHONE], or [PHONE].",
    "phone: 2125550187": "phone: [PHONE]",
    "+1 (706) 555-0138 4111111111111111": "[PHONE] [CARD]",
    "a@1.2.3.4 twice": "[EMAIL] twice",
}
NON_PII_TEXTS = [
    "order 2125550187 of 2024-03-17 at 12:30:45",
    "tracking 9807915762804490 cost 12 500 000 EUR",
    "between 1998-2004, ISBN 978-3-161-48410-7, version 1.2.3.400",
    "pi is 3.14159265358979 and root@localhost is nobody",
]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.SpanModel.fit(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(5)
    fragments = [
        *"@@..  -+()_é😀\n",
        "ab",
        "0",
        "12",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "+49 30 1234567",
        "a@b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    rows = make_edge_case_documents(
        [*texts, *REDACTIONS, "a@b.c_d@e.f", "0" * 30 + "1.2.3.4"]
    )
    result_rows = personal_data.find(make_documents_df(spark, rows), model).collect()
    base_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.base])
        for row in result_rows
    ]
    assert to_multiset(base_spans) == to_multiset(
        (doc_id, brute_force.find_base_pii_spans(text)) for doc_id, text in rows
    )
    assert {pii_type for _, spans in base_spans for pii_type, *_ in spans} == set(
        personal_data.PII_TYPES
    )


def test_redact_replaces_only_pii(spark, model):
    rows = make_edge_case_documents([*REDACTIONS, *NON_PII_TEXTS])
    redacted_df = personal_data.redact(
        make_documents_df(spark, rows).withColumn("n_chars", F.length("text")), model
    )
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
    expected = [(doc_id, REDACTIONS.get(text, text)) for doc_id, text in rows]
    assert to_multiset(
        redacted_df.select("doc_id", "text", "n_chars", "changed")
    ) == to_multiset(
        (doc_id, text, None if text is None else len(text), "theirs")
        for doc_id, text in expected
    )


def test_redact_handles_long_runs_and_many_spans(spark, model):
    runs = ["7" * 300_000, "x" * 300_000 + "@", "1-" * 100_000, "+" + "1" * 100_000]
    cases = {
        **{run: run for run in runs},
        "a@" + "b." * 50_000: "[EMAIL].",
        "é a@b.co " * 5000: "é [EMAIL] " * 5000,
    }
    redacted_df = personal_data.redact(
        make_documents_df(spark, enumerate(cases)), model
    )
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        enumerate(cases.values())
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, EXAMPLE_COUNT + 1500).exceptAll(
        generate_synthetic_examples(spark)
    )
    rows = held_out_df.select("spans", model.spans(F.col("text"))).collect()
    pairs = [
        ({tuple(span) for span in expected}, predicted) for expected, predicted in rows
    ]
    recall = np.mean(
        [
            expected <= {span[:3] for span in predicted}
            for expected, predicted in pairs
            if expected
        ]
    )
    precision = np.mean(
        [
            span[:3] in expected
            for expected, predicted in pairs
            for span in predicted
            if not span.base
        ]
    )
    assert recall > 0.97 and precision > 0.95


def test_boosted_trees_are_calibrated_and_match_column_expression(spark):
    rng = np.random.default_rng(6)
    features = rng.integers(0, 5, (9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 2), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = BoostedTrees.fit(features[:6000], labels[:6000], 10).calibrated(
        features[6000:], labels[6000:]
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.04
    scores = (
        spark.range(1)
        .select(*(trees.probability(F.lit(row.tolist())) for row in features[:5]))
        .first()
    )
    assert list(scores) == pytest.approx(trees.probabilities(features[:5]))


def test_empty_input(spark, model):
    assert personal_data.find(make_documents_df(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="too few"):
        personal_data.SpanModel.fit(generate_synthetic_examples(spark, 0))

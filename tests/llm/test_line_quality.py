"""Test the conditional random field against brute-force enumeration, and the classifier on held-out documents."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlane.llm import line_quality
from stormlane.llm.crf import UNKNOWN_LABEL, ChainCrf
from stormlane.llm.line_quality import LineModel
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    junk,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, LABEL_SCHEMA, (dict(zip(LABEL_SCHEMA, row)) for row in rows))
    )


def enumerate_label_sequences(crf, features):
    """Return all possible label sequences for one chain, and their probabilities."""
    sequences = np.array(list(itertools.product((0, 1), repeat=len(features))))
    weights = np.exp(
        sequences @ features @ crf.weights
        + crf.transitions[sequences[:, :-1], sequences[:, 1:]].sum(axis=1)
    )
    return sequences, weights / weights.sum()


def make_corpus(seed, num_docs):
    """Yield ``(text, quality)`` pairs. Every fourth document is low-quality text under a clean heading."""
    rng = random.Random(seed)
    for n in range(num_docs):
        low_quality_text = "\n".join(
            [
                prose(rng, 5),
                *(junk(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 5))),
            ]
        )
        yield (
            (prose(rng, rng.randint(20, 200), rng.randint(5, 60)), 1)
            if n % 4
            else (low_quality_text, 0)
        )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_corpus(12, 300))
    edge_case_labels = [(1, 1), (2, 0), (3, None), (None, 1), (10**6, 0), (300, 1)]
    docs_df = make_documents_df(spark, enumerate([*texts, None]))
    return LineModel.fit(
        docs_df, make_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(13)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([1, 6, 0, 2, 4])
    features = rng.normal(size=(lengths.sum(), 3))
    distributions = [
        enumerate_label_sequences(crf, chain)
        for chain in np.split(features, lengths.cumsum())
        if len(chain)
    ]
    assert crf.marginals(features, lengths) == pytest.approx(
        np.concatenate([p @ sequences for sequences, p in distributions])
    )


def test_fit_recovers_known_crf_from_partially_masked_labels():
    rng = np.random.default_rng(14)
    true_crf = ChainCrf(np.array([1.5, -1.0]), np.array([[1.0, -0.5], [-0.5, 1.0]]))
    chains = rng.normal(size=(2000, 5, 2))
    labels = np.concatenate(
        [
            rng.choice(sequences, p=p)
            for sequences, p in (
                enumerate_label_sequences(true_crf, chain) for chain in chains
            )
        ]
    )
    features = chains.reshape(-1, 2)
    lengths = np.full(len(chains), 5)
    fitted_crf = ChainCrf.fit(
        features,
        np.where(rng.random(len(labels)) < 0.3, UNKNOWN_LABEL, labels),
        lengths,
    )
    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.12)
    assert (
        np.abs(
            fitted_crf.marginals(features, lengths)
            - true_crf.marginals(features, lengths)
        ).mean()
        < 0.02
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = zip(*make_corpus(15, 200))
    predictions_df = line_quality.classify(
        make_documents_df(spark, enumerate(texts)), model
    ).select("doc_id", "predicted")
    assert to_multiset(predictions_df) == to_multiset(enumerate(labels))


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(16)
    lines = [
        generate(rng, 30)
        for generate in (prose, prose, prose, junk, junk, junk, prose, prose)
    ]
    text = F.lit("\n \n".join(lines))
    line_scores, doc_score = (
        spark.range(1).select(model.line_scores(text), model.score(text)).first()
    )
    assert [round(score) for score in line_scores] == [1, 1, 1, 0, 0, 0, 1, 1]
    assert doc_score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    rows = make_edge_case_documents([prose(random.Random(17), 100_000, 20)])
    scored_rows = line_quality.classify(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {
        row.score
        for row in scored_rows
        if row.doc_id in [doc_id for doc_id, _ in rows[1:5]]
    } == {0}
    filtered_df = line_quality.filter_by_quality(make_documents_df(spark, rows), model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in scored_rows if row.predicted
    )


def test_fit_handles_no_labels_and_single_class(spark):
    docs_df = make_documents_df(
        spark, [(1, "A line."), (2, "Another line.\nAnd a third.")]
    )
    no_label_model, single_class_model = (
        LineModel.fit(docs_df, make_labels_df(spark, labels))
        for labels in ([], [(1, 1), (2, 1)])
    )
    assert {
        row.score for row in line_quality.classify(docs_df, no_label_model).collect()
    } == {0.5}
    assert line_quality.filter_by_quality(docs_df, single_class_model).count() == 2
    assert line_quality.classify(make_documents_df(spark, []), no_label_model).isEmpty()

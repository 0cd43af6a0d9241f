"""Test text statistics against a brute-force reference, and likelihood ratio scoring on documents outside the trusted set."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stormlane.llm import quality_rules
from stormlane.llm.quality_rules import PSEUDO_COUNT, NgramRatios
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    junk,
    make_edge_case_documents,
    prose,
)

NEUTRAL_RATIOS = NgramRatios((0,))


def test_statistics_and_base_rules(spark):
    rng = random.Random(10)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "c\t", "é#\n", "\n", " \n", "<>"], k=size))
        for size in range(0, 300, 3)
    ]
    unique_words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:26],
    ]
    rows = make_edge_case_documents(
        [
            *noisy_texts,
            *map(" ".join, boundary_cases),
            "a a a",
            "a a a a",
            prose(rng, 100_000),
        ]
    )

    def make_expected_row(doc_id, text):
        stats = brute_force.text_statistics(text)
        failed = stats["n_words"] < 50 or 2 * stats["n_repeat_words"] > stats["n_words"]
        return doc_id, *stats.values(), failed, not failed, 0.0

    assert to_multiset(
        quality_rules.evaluate_quality(make_documents_df(spark, rows), NEUTRAL_RATIOS)
    ) == to_multiset(make_expected_row(*row) for row in rows)


def test_score_is_mean_log_ratio(spark):
    trusted_df = make_documents_df(spark, [(1, "good")] * 10)
    ratios = NgramRatios.fit(
        make_documents_df(spark, [(1, "good")] * 10 + [(2, "bad")] * 30 + [(3, None)]),
        trusted_df,
    )
    smoothing = PSEUDO_COUNT / 20
    good_score = math.log((1 / 2 + smoothing) / (1 / 8 + smoothing))
    bad_score = math.log(smoothing / (3 / 8 + smoothing))
    scores_df = spark.range(1).select(
        *(ratios.score(F.lit(text)) for text in ("good", "bad", "good bad", "new", ""))
    )
    assert list(scores_df.first()) == pytest.approx(
        [good_score, bad_score, (good_score + 2 * bad_score) / 4, 0, 0], abs=1e-4
    )


def test_filter_drops_junk_and_keeps_unseen_prose(spark):
    rng = random.Random(11)
    clean_texts = [prose(rng, 120) for _ in range(150)]
    junk_texts = [junk(rng, 120) for _ in range(30)]
    corpus_df = make_documents_df(
        spark,
        [
            *enumerate(clean_texts + junk_texts),
            (0, clean_texts[0]),
            (None, clean_texts[1]),
            (999, None),
        ],
    )
    filtered_df = quality_rules.filter_by_rules(
        corpus_df, NgramRatios.fit(corpus_df, corpus_df.where("doc_id < 50"))
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(filtered_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "theirs") for doc_id in [*range(150), 0, None]
    )


def test_empty_corpus_or_trusted_set_gives_neutral_ratios(spark):
    non_empty_df = make_documents_df(spark, [(1, "a b")])
    empty_df = make_documents_df(spark, [])
    assert (
        set(NgramRatios.fit(non_empty_df, empty_df).log_ratios)
        == set(NgramRatios.fit(empty_df, non_empty_df).log_ratios)
        == {0}
    )
    assert quality_rules.evaluate_quality(empty_df, NEUTRAL_RATIOS).isEmpty()

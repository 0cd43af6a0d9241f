"""Test spot signatures against a pure-Python reference that uses sets of word chains."""

import itertools
import random
import string

import pytest
from pyspark.sql import functions as F

from stormlane.llm import spot_signatures
from stormlane.llm.spot_signatures import (
    SpotSignatureConfig,
    jaccard_similarity,
    compute_signatures,
)
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df


def compute_spot_signatures(text, config=SpotSignatureConfig()):
    words = [
        normalized
        for word in brute_force.words(text)
        if (normalized := word.lower().strip(string.punctuation))
    ]
    anchor_indices = [
        index for index, word in enumerate(words) if word in config.anchors
    ] or range(len(words))
    skipped_words = {*config.anchors, *config.stop_words}

    def build_chain(anchor_index):
        content_words = (
            words[n]
            for n in range(anchor_index + 1, len(words))
            if words[n] not in skipped_words
        )
        strided_words = itertools.islice(
            content_words, config.distance - 1, None, config.distance
        )
        return words[anchor_index], *itertools.islice(
            strided_words, config.chain_length
        )

    return set(map(build_chain, anchor_indices))


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_chains_ignore_stop_words_case_and_punctuation():
    assert compute_spot_signatures("At a rally, to kick off THE long campaign is") == {
        ("a", "rally", "kick"),
        ("the", "long", "campaign"),
        ("is",),
    }


@pytest.mark.parametrize(
    "rule",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("the",), (), chain_length=3, distance=2),
    ],
)
def test_signature_counts_and_jaccard_similarity_match_reference(spark, rule):
    rng = random.Random(3)
    texts = [prose(rng, size) for size in (10, 50, 300, 30_000)]
    pairs = [
        (text, apply_random_edits(rng, text, num_edits))
        for text in texts
        for num_edits in (0, 1, 8)
    ]
    pairs += [
        *itertools.pairwise(brute_force.EDGE_CASE_TEXTS),
        (texts[2], texts[2][:300]),
        (texts[2], texts[2].upper()),
    ]
    pairs_df = make_df(
        spark, {"a": "string", "b": "string"}, ({"a": a, "b": b} for a, b in pairs)
    )
    signatures_df = pairs_df.select(
        compute_signatures("a", rule).alias("a"),
        compute_signatures("b", rule).alias("b"),
    )
    actual_df = signatures_df.select(
        F.size("a"),
        jaccard_similarity(F.col("a"), F.col("b")),
        jaccard_similarity(F.col("a"), F.col("b"), 0.8),
    )
    expected = [
        (
            len(compute_spot_signatures(a, rule)),
            jaccard(compute_spot_signatures(a, rule), compute_spot_signatures(b, rule)),
        )
        for a, b in pairs
    ]
    assert to_multiset(actual_df) == to_multiset(
        (size, similarity, similarity if similarity >= 0.8 else 0)
        for size, similarity in expected
    )


@pytest.mark.parametrize(
    ("threshold", "part_signatures"), [(0.8, 10**6), (0.5, 100), (1.0, 10**6)]
)
def test_near_duplicate_groups_match_brute_force(spark, threshold, part_signatures):
    rng = random.Random(4)
    originals = [prose(rng, size) for size in (40, 90, 150, 160)]
    texts = [
        apply_random_edits(rng, text, rng.randrange(14))[rng.randrange(150) :]
        for text in originals
        for _ in range(25)
    ]
    rows = make_edge_case_documents(texts)[:-1]
    doc_ids = [doc_id for doc_id, _ in rows]
    signature_sets = [compute_spot_signatures(text) for _, text in rows]
    expected = brute_force.find_connected_components(
        doc_ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold
    )
    actual_df = spot_signatures.find_near_duplicates(
        make_documents_df(spark, rows), threshold, part_signatures=part_signatures
    )
    assert to_multiset(actual_df) == to_multiset(zip(doc_ids, expected))


def test_handles_empty_input_and_null_ids(spark):
    assert spot_signatures.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
    rows = [(None, "the same text"), (4, "The same text."), (None, "a different one")]
    assert to_multiset(
        spot_signatures.find_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset([(None, 4), (4, 4), (None, None)])

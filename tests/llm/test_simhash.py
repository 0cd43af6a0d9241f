"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random

import pytest

from stormlane.llm import simhash
from stormlane.llm.buckets import with_connected_components
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_fingerprints_and_components(spark, either_size):
    rng = random.Random(2)
    originals = [prose(rng, 400) for _ in range(8)]
    texts = [
        apply_random_edits(rng, text, num_edits)
        for text in originals
        for num_edits in (0, 0, 1, 1, 2, 9)
    ]
    rows = make_edge_case_documents([*texts, originals[0].upper()])[:-1]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    doc_ids = [doc_id for doc_id, _ in rows]
    components = brute_force.find_connected_components(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(components)) < len(set(fingerprints))
    assert to_multiset(
        simhash.find_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset(zip(doc_ids, map(signed, fingerprints), components))


@pytest.mark.parametrize(
    ("max_distance", "part_size"),
    [(0, 1000), (1, 1000), (3, 1000), (4, 1000), (4, 8), (8, 40)],
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, max_distance, part_size
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.randint(max_distance, max_distance + 1)
        )
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    doc_ids = range(len(fingerprints))
    schema = {"doc_id": "bigint", "node": "bigint"}
    nodes_df = make_df(
        spark,
        schema,
        (dict(zip(schema, row)) for row in zip(doc_ids, map(signed, fingerprints))),
    )
    components_df = with_connected_components(
        nodes_df,
        simhash.find_fingerprint_edges(nodes_df, max_distance, part_size),
        "group",
    )
    expected = brute_force.find_connected_components(
        doc_ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    assert to_multiset(components_df.select("doc_id", "group")) == to_multiset(
        zip(doc_ids, expected)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (prose(random.Random(seed), 200) for seed in range(3))
    rows = [
        (5, a),
        *[(3, a)] * 300,
        (3, a.upper()),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (9, None),
        (8, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(
        (row.doc_id, row.text.lower()) for row in deduplicated_df.collect()
    ) == to_multiset([(3, a.lower()), (3, b.lower()), (None, c.lower()), (8, " ")])


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()

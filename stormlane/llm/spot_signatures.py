"""Near-duplicate detection with spot signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).

A signature is a common word (the anchor) followed by the next few content words. Prose yields many signatures and
navigation menus yield few, so the signature set fingerprints a page's main content. Sets are compared by Jaccard
similarity, which is bounded by their size ratio: only sets in the same or adjacent length buckets can match.
"""

from __future__ import annotations

import functools
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName
from stormlane.llm.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    portions,
    segment_positions,
    segment_sums,
)
from stormlane.llm.buckets import find_edges_in_buckets, with_connected_components
from stormlane.llm.expressions import null_to_empty
from stormlane.operators.joins import HOT_KEY_COUNT, lookup
from stormlane.scratch import materialize, materialize_and_clean_up
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

JACCARD_THRESHOLD = 0.8
# Each task compares sets totalling about twice this many signatures.
PART_SIGNATURES = 250_000

# Articles and the forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = (
    *"a an the is are was were be been has have had".split(),
    *"der die das den dem ein eine ist sind war hat".split(),
    *"le la les un une des du est sont ont".split(),
    *"el los las una del es son está".split(),
)
# Frequent prepositions, conjunctions and pronouns of the same languages. Chains skip these and the anchors.
STOP_WORDS = (
    *"of and to in that it for on as with by this at from or".split(),
    *"und von zu mit sich auf für im nicht als".split(),
    *"de et en que qui dans pour pas au sur par".split(),
    *"y se por con no para al lo".split(),
)

_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…–—"
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings. A chain takes every ``distance``-th content word after the anchor, up to ``chain_length``."""

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1


def compute_signatures(
    text: ColumnOrName, rule: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return a text's sorted, distinct 64-bit signatures, ignoring case and punctuation around words.

    Chains are truncated at the end of the text. If a text has no anchors, every word is used as an anchor, so that
    lists and unsupported languages can still be distinguished. Null texts and texts without words return an empty set.
    """

    @F.arrow_udf("array<long>")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        chunks = portions(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_signatures_arrow(texts[chunk], rule) for chunk in chunks]
        )

    return spot_signatures(null_to_empty(text))


def length_bucket(size: Column, threshold: float) -> Column:
    """Bucket set sizes geometrically by a factor of ``1 / threshold``; sets two or more buckets apart cannot match."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (_EPSILON - math.log(threshold)))


def jaccard_similarity(a: Column, b: Column, threshold: float = _EPSILON) -> Column:
    """Return the Jaccard similarity of two sorted sets, or 0 if below the threshold. Equal sets, even empty, score 1.

    The intersection is skipped when the length buckets, sizes or value ranges already rule out a match.
    """
    min_size = F.least(F.size(a), F.size(b))
    max_size = F.greatest(F.size(a), F.size(b))
    is_candidate = (
        (length_bucket(max_size, threshold) - length_bucket(min_size, threshold) <= 1)
        & (F.try_divide(min_size, max_size) >= threshold)
        & (
            F.greatest(F.get(a, 0), F.get(b, 0))
            <= F.least(F.get(a, F.size(a) - 1), F.get(b, F.size(b) - 1))
        )
    )
    overlap = F.size(F.array_intersect(a, b))
    jaccard = overlap / (min_size + max_size - overlap)
    return (
        F.when(a == b, 1.0)
        .when(is_candidate, F.when(jaccard >= threshold, jaccard).otherwise(0.0))
        .otherwise(0.0)
    )


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    rule: SpotSignatureConfig = SpotSignatureConfig(),
    part_signatures: int = PART_SIGNATURES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id`` and ``class_id`` for each input row.

    ``class_id`` is the smallest id in the connected component formed by pairs with a Jaccard similarity of at least
    ``threshold``. Identical signature sets are deduplicated before the search. Candidates come from prefix filtering:
    each set is indexed, in its length bucket and the next, under just enough of its rarest signatures that every
    match shares one.

    Texts without words form one cluster. Duplicate rows are preserved, ``class_id`` is null if all ids in a cluster
    are null, and other columns are dropped. Intermediate tables are deleted, so only the result stays on disk.
    """
    build_clusters = functools.partial(
        _assign_clusters, documents, threshold, rule, part_signatures
    )
    return materialize_and_clean_up(
        documents.sparkSession, build_clusters, "classes"
    ).rows


def _assign_clusters(
    documents: DataFrame,
    threshold: float,
    rule: SpotSignatureConfig,
    part_signatures: int,
) -> DataFrame:
    signatures_df = documents.select(
        F.col("doc_id").cast("long"),
        compute_signatures("text", rule).alias("signatures"),
    )
    docs_df = materialize(
        signatures_df.withColumn("row", F.monotonically_increasing_id()), "signatures"
    ).rows
    docs_df = docs_df.withColumn(
        "digest", F.struct(F.xxhash64("signatures"), F.xxhash64(F.lit(1), "signatures"))
    )
    deduplicated_df = docs_df.groupBy("digest").agg(
        F.min("row").alias("node"), F.first("signatures").alias("signatures")
    )
    sets_df = materialize(deduplicated_df, "signature-sets").rows
    members_df = _build_inverted_index(sets_df, threshold).join(
        sets_df.drop("digest"), "node"
    )
    compare_fn = functools.partial(_compare_signature_sets, threshold=threshold)
    edges_df = find_edges_in_buckets(
        members_df, compare_fn, F.size("signatures"), part_signatures
    )
    nodes_df = lookup(
        docs_df.select("doc_id", "digest"),
        sets_df.drop("signatures"),
        ["digest"],
        "inner",
    )
    return with_connected_components(nodes_df, edges_df, "class_id").select(
        "doc_id", "class_id"
    )


def _build_inverted_index(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``(bucket, node)`` rows such that any two matching sets share a bucket."""
    size = F.col("size")
    postings_df = sets_df.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    by_set = _filter_shared_postings(postings_df).groupBy("node", "size")
    ranked_df = by_set.agg(
        F.sort_array(F.collect_list(F.struct("count", "signature")))["signature"].alias(
            "shared"
        )
    )
    # Prefix filter: a match can miss at most ``size - min_overlap`` signatures, including all those unique to this set.
    min_overlap = F.ceil(size * threshold - _EPSILON)
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    length_buckets = F.array(
        length_bucket(size, threshold), length_bucket(size, threshold) + 1
    )
    entries_df = ranked_df.withColumn("signature", F.explode(prefix)).withColumn(
        "class", F.explode(length_buckets)
    )
    index_df = materialize(
        entries_df.select(F.xxhash64("signature", "class").alias("bucket"), "node"),
        "signature-index",
    ).rows
    # Near duplicates share many buckets, so deduplicate buckets that have identical members.
    members_digest = F.struct(
        F.count("*").alias("size"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in (0, 1)),
    )
    buckets_df = (
        index_df.groupBy("bucket")
        .agg(members_digest.alias("members"))
        .where(F.col("members.size") > 1)
    )
    return lookup(
        index_df,
        buckets_df.groupBy("members").agg(F.min("bucket").alias("bucket")),
        ["bucket"],
        "semi",
    )


def _filter_shared_postings(postings_df: DataFrame) -> DataFrame:
    """Keep postings whose signature occurs in more than one set, and add the number of those sets as ``count``.

    The counts table grows with the corpus, so only the most frequent signatures are broadcast. This also keeps those
    hot keys out of the shuffle join.
    """
    counts_df = materialize(
        postings_df.groupBy("signature").count().where(F.col("count") > 1),
        "signature-counts",
    ).rows
    hot_keys_df = F.broadcast(
        materialize(
            counts_df.orderBy(F.desc("count")).limit(HOT_KEY_COUNT),
            "frequent-signatures",
        ).rows
    )
    rare_postings_df = postings_df.join(hot_keys_df, "signature", "anti").join(
        counts_df, "signature"
    )
    return rare_postings_df.unionByName(postings_df.join(hot_keys_df, "signature"))


def _compare_signature_sets(
    members: pa.RecordBatch, ends: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each set with the later sets in its tile, skipping pairs that fail the size filter or are already connected."""
    sets = members["signatures"]
    sizes = sets.value_lengths().to_numpy()
    rows = np.arange(len(sets))
    components = rows.copy()
    for row, start, end in zip(rows, np.searchsorted(ends, ends), ends):
        candidates = rows[row + 1 : end]
        size_ratio = np.minimum(sizes[candidates], sizes[row]) / np.maximum(
            sizes[candidates], sizes[row]
        )
        candidates = candidates[
            (size_ratio >= threshold) & (components[candidates] != components[row])
        ]
        if len(candidates):
            is_shared = pc.is_in(
                sets.take(candidates).flatten(), sets[row].values
            ).to_numpy(zero_copy_only=False)
            overlap = segment_sums(is_shared, lengths_to_offsets(sizes[candidates]))
            matches = candidates[
                overlap / (sizes[candidates] + sizes[row] - overlap) >= threshold
            ]
            components[start:end][
                np.isin(components[start:end], components[matches])
            ] = components[row]
    yield rows, components


def _compute_signatures_arrow(
    texts: pa.Array, rule: SpotSignatureConfig
) -> pa.ListArray:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)

    def is_in(words: tuple[str, ...]) -> np.ndarray:
        return pc.is_in(normalized, pa.array(words, normalized.type)).to_numpy(
            zero_copy_only=False
        )

    hashes = _word_hashes(normalized)
    word_ids = encoded.indices.to_numpy()
    text_ids = pc.list_parent_indices(tokens).to_numpy()
    is_anchor = is_in(rule.anchors)[word_ids]
    is_content = ~is_in((*rule.anchors, *rule.stop_words, ""))[word_ids]
    lacks_anchors = np.bincount(text_ids[is_anchor], minlength=len(texts)) == 0
    anchor_positions = np.flatnonzero(
        is_anchor | (lacks_anchors[text_ids] & ~is_in(("",))[word_ids])
    )
    content_positions = np.flatnonzero(is_content)
    chain_text_ids = text_ids[anchor_positions]
    chains = hashes[word_ids[anchor_positions]]
    prev_content_idx = np.searchsorted(content_positions, anchor_positions, "right") - 1
    text_end = np.cumsum(
        np.bincount(text_ids[content_positions], minlength=len(texts))
    )[chain_text_ids]
    for step in range(1, rule.chain_length + 1):
        content_idx = prev_content_idx + step * rule.distance
        in_bounds = content_idx < text_end
        chains[in_bounds] = (
            _splitmix64(chains[in_bounds])
            + hashes[word_ids[content_positions[content_idx[in_bounds]]]]
        )

    order = np.lexsort((chains.view(np.int64), chain_text_ids))
    chains = chains.view(np.int64)[order]
    chain_text_ids = chain_text_ids[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (chains[1:] != chains[:-1]) | (
        chain_text_ids[1:] != chain_text_ids[:-1]
    )
    return to_list_array(
        chains[is_first],
        lengths_to_offsets(np.bincount(chain_text_ids[is_first], minlength=len(texts))),
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    position_encoded_bytes = (segment_positions(np.diff(offsets)) + 1) * 256 + data
    return segment_sums(
        _splitmix64(position_encoded_bytes.view(np.uint64)), offsets, np.uint64
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes each input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

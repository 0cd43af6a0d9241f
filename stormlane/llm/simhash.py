"""Near-duplicate detection using SimHash with bit-sliced Hamming distance comparison.

Fingerprints are deduplicated before the search. The 64 bits are split into ``max_distance + 2`` bands. Fingerprints
within the distance agree on at least two bands, so bucketing by every pair of bands misses no match. Within buckets,
fingerprints are stored as bit planes: a word holds the same bit of 64 of them, so one operation updates 64 distances.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.llm.arrays import (
    lengths_to_offsets,
    portions,
    segment_positions,
    segment_sums,
)
from stormlane.llm.buckets import find_edges_in_buckets, with_connected_components
from stormlane.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    nest_row_with_columns,
    let,
    find_all_matches,
    null_to_empty,
    select_id_and_text,
)
from stormlane.scratch import materialize
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# A task compares at most about twice this many fingerprints pairwise.
PART_SIZE = 16_384

_FINGERPRINT_BITS = 64
_HASHES_PER_STEP = 65_536
_BLOCKS_PER_STEP = 16_384


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's lowest id).

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's word shingles, after ASCII
    lowercasing. A text shorter than one shingle is hashed as a single shingle. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and a shared id alone does not connect
    rows. ``component_id`` is null if all ids in the component are null. Other columns are dropped.
    """
    components_df = _assign_components(
        select_id_and_text(documents), shingle_words, max_distance, part_size
    )
    return components_df.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, with all its columns.

    Null ids sort last. Ties are broken by a digest of the text; among rows with equal id and text, any one is kept.
    """
    digest = F.unhex(
        F.md5(
            F.concat(
                null_to_empty(F.col("doc_id").cast("string")),
                F.lit(":"),
                null_to_empty("text"),
            )
        )
    )
    components_df = _assign_components(
        select_id_and_text(documents).withColumn("digest", digest),
        shingle_words,
        max_distance,
        PART_SIZE,
    )
    min_id_df = components_df.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives_df = min_id_df.groupBy("component").agg(
        F.min("digest").alias("digest")
    )
    return (
        nest_row_with_columns(documents, digest=digest)
        .dropDuplicates(["digest"])
        .join(representatives_df, "digest")
        .select("row.*")
    )


def _assign_components(
    df: DataFrame, shingle_words: int, max_distance: int, part_size: int
) -> DataFrame:
    hashed_df = df.withColumn(
        "hashes", _shingle_hashes(F.col("text"), shingle_words)
    ).drop("text")
    simhash_df = hashed_df.mapInArrow(
        _compute_fingerprints, f"{hashed_df.drop('hashes').schema.toDDL()}, node long"
    )
    fingerprints_df = materialize(simhash_df, "fingerprints").rows
    return with_connected_components(
        fingerprints_df,
        find_fingerprint_edges(fingerprints_df, max_distance, part_size),
        "component_id",
    )


def find_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ``node`` values within Hamming distance ``max_distance``."""
    if not 0 <= max_distance <= _FINGERPRINT_BITS - 2:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BITS - 2}."
        )
    band_count = max_distance + 2
    band_masks = [
        sum(1 << bit for bit in range(first_bit, _FINGERPRINT_BITS, band_count))
        for first_bit in range(band_count)
    ]
    pair_masks = (
        np.array([a | b for a, b in itertools.combinations(band_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in pair_masks
    ]
    members = (
        fingerprints_df.select("node")
        .distinct()
        .withColumn("bucket", F.explode(F.array(*bucket_keys)))
    )
    return find_edges_in_buckets(
        members,
        functools.partial(_compare_fingerprints, max_distance=max_distance),
        F.lit(1),
        part_size,
    )


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            start_words,
            lambda word, i: F.xxhash64(
                F.concat_ws(
                    " ", word, *(F.get(words, i + n) for n in range(1, shingle_words))
                )
            ),
        )

    return let(find_all_matches(ascii_lower(text), WORD_PATTERN), hash_shingles)


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_counts = batch["hashes"].value_lengths().to_numpy()
        fingerprints = np.zeros(len(batch), np.uint64)
        for row_slice in portions(hash_counts, _HASHES_PER_STEP):
            hashes, offsets = batch["hashes"][row_slice].flatten().to_numpy().view(
                np.uint64
            ), lengths_to_offsets(hash_counts[row_slice])
            # Count two bit positions at once, one in each 32-bit half of a word.
            packed_counts = [
                segment_sums((hashes >> bit) & 0x1_0000_0001, offsets, np.uint64)
                for bit in range(_FINGERPRINT_BITS // 2)
            ]
            bit_counts = np.concatenate(
                [np.array(packed_counts) & 0xFFFF_FFFF, np.array(packed_counts) >> 32]
            )
            fingerprints[row_slice] = _pack_bits(
                (2 * bit_counts > hash_counts[row_slice]).T
            )[:, 0]
        yield batch.drop_columns("hashes").append_column(
            "node", pa.array(fingerprints.view(np.int64))
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(bits), axis=1, bitorder="little").view(
        np.uint64
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _compare_fingerprints(
    members: pa.RecordBatch, ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each fingerprint with the later ones in its tile, in blocks of 64 with one fingerprint per bit lane."""
    fingerprints = members["node"].to_numpy().view(np.uint64)
    bit_planes = _pack_bits(
        _unpack_bits(
            np.pad(fingerprints, (0, -len(fingerprints) % _FINGERPRINT_BITS))
        ).T
    )
    low_lane_masks = _pack_bits(
        np.tri(_FINGERPRINT_BITS + 1, _FINGERPRINT_BITS, -1, bool)
    )[:, 0]
    queries = np.flatnonzero(ends > np.arange(len(fingerprints)) + 1)
    block_counts = (
        (ends[queries] - 1) // _FINGERPRINT_BITS
        - (queries + 1) // _FINGERPRINT_BITS
        + 1
    )
    for query_slice in portions(block_counts, _BLOCKS_PER_STEP):
        query_idx = np.repeat(queries[query_slice], block_counts[query_slice])
        block_idx = (query_idx + 1) // _FINGERPRINT_BITS + segment_positions(
            block_counts[query_slice]
        )
        start_lane, end_lane = (
            np.clip(row - block_idx * _FINGERPRINT_BITS, 0, _FINGERPRINT_BITS)
            for row in (query_idx + 1, ends[query_idx])
        )
        matched, lane_masks = _find_matching_lanes(
            bit_planes,
            fingerprints[query_idx],
            block_idx,
            low_lane_masks[end_lane] & ~low_lane_masks[start_lane],
            max_distance,
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield query_idx[matched[match_idx]], block_idx[
            matched[match_idx]
        ] * _FINGERPRINT_BITS + lane_idx


def _find_matching_lanes(
    bit_planes: np.ndarray,
    fingerprints: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (fingerprint, block) pairs with a match within ``max_distance``, and the lane masks."""
    # Each counter word holds one bit of 64 distances. Counters are biased to overflow once max_distance is exceeded.
    counter_bits = max(1, max_distance.bit_length())
    bias = 2**counter_bits - 1 - max_distance
    counters = [lane_masks * np.uint64(bias >> i & 1) for i in range(counter_bits)]
    active_idx = np.arange(len(fingerprints))
    for bit in range(0, _FINGERPRINT_BITS, 2):
        a, b = (
            bit_planes[plane][block_idx] ^ -((fingerprints >> plane) & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder accumulates the differences from two bit planes at once.
        carry = (a & b) | (counters[0] & (a ^ b))
        counters[0] ^= a ^ b
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % 8 == 0:
            keep_idx = np.flatnonzero(lane_masks)
            active_idx, fingerprints, block_idx, lane_masks = (
                active_idx[keep_idx],
                fingerprints[keep_idx],
                block_idx[keep_idx],
                lane_masks[keep_idx],
            )
            counters = [counter[keep_idx] for counter in counters]
            if not len(active_idx):
                break
    return active_idx, lane_masks

"""Byte-level BPE merging: repeatedly merge the adjacent pair that forms the lowest-ranked token, leftmost first."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormlane.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Vectorised merging scans the whole word once per merge. Above this many bytes, a heap is faster.
_LONG_WORD_BYTES = 64
_NO_TOKEN = np.iinfo(np.int32).max


class BpeMerger:
    """Encodes words using a vocabulary table of ``token`` bytes and ``id``, where the id is also the merge rank."""

    def __init__(self, vocabulary: pa.Table):
        self.tokens = vocabulary["token"].combine_chunks()
        self.ids = vocabulary["id"].combine_chunks()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-empty word. Words already in the vocabulary skip merging."""
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        needs_merge = self._ranks(to_binary_array(data, offsets)) == _NO_TOKEN
        # Per-byte mask of token start positions.
        is_token_start = np.append(np.repeat(needs_merge, lengths), True)
        is_token_start[offsets] = True
        self._merge_in_step(
            data, offsets, is_token_start, needs_merge & (lengths <= _LONG_WORD_BYTES)
        )
        if len(
            long_words := np.flatnonzero(needs_merge & (lengths > _LONG_WORD_BYTES))
        ):
            ranks = dict(zip(self.tokens.to_pylist(), self.ids.to_pylist()))
            for start, stop in zip(offsets[long_words], offsets[long_words + 1]):
                is_token_start[start:stop] = _merge_by_heap(
                    data[start:stop].tobytes(), ranks
                )
        token_offsets = np.flatnonzero(is_token_start)
        return to_list_array(
            self._ranks(to_binary_array(data, token_offsets)),
            np.searchsorted(token_offsets, offsets),
        )

    def _ranks(self, candidates: pa.Array) -> np.ndarray:
        return (
            self.ids.take(pc.index_in(candidates, self.tokens))
            .fill_null(_NO_TOKEN)
            .to_numpy()
        )

    def _merge_in_step(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_token_start: np.ndarray,
        word_mask: np.ndarray,
    ) -> None:
        """Apply one merge per selected word in each vectorised pass, updating ``is_token_start`` in place."""
        token_counts = np.diff(offsets)
        positions = np.flatnonzero(np.repeat(word_mask, token_counts))
        text = data[positions]
        token_lengths = np.ones(len(positions), np.int64)
        token_counts = token_counts[word_mask]
        while len(token_counts):
            word_offsets = lengths_to_offsets(token_counts)
            token_offsets = lengths_to_offsets(token_lengths)
            # Pairs at even indices do not overlap, nor do those at odd indices, so both are zero-copy views of the text.
            even_pairs = to_binary_array(text, token_offsets[0::2])
            odd_pairs = to_binary_array(text, token_offsets[1::2])
            pair_ranks = self._ranks(pa.chunked_array([even_pairs, odd_pairs]))
            ranks = np.empty(len(positions), np.int64)
            ranks[0:-1:2], ranks[1:-1:2] = (
                pair_ranks[: len(even_pairs)],
                pair_ranks[len(even_pairs) :],
            )
            ranks[word_offsets[1:] - 1] = _NO_TOKEN
            best_rank, best_index = np.divmod(
                np.minimum.reduceat(
                    ranks * len(positions) + np.arange(len(positions)),
                    word_offsets[:-1],
                ),
                len(positions),
            )
            can_merge = best_rank != _NO_TOKEN
            left = best_index[can_merge]
            is_active = np.repeat(can_merge, token_counts)
            text = text[np.repeat(is_active, token_lengths)]
            token_lengths[left] += token_lengths[left + 1]
            is_token_start[positions[left + 1]] = is_active[left + 1] = False
            positions = positions[is_active]
            token_lengths = token_lengths[is_active]
            token_counts = token_counts[can_merge] - 1


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[bool]:
    """Merge a word of any length using a min-heap and return a per-byte mask of token start positions."""
    size = len(word)
    is_token_start = [True] * size
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(left: int) -> None:
        if (
            left >= 0
            and (right := ends[left]) < size
            and (rank := ranks.get(word[left : ends[right]])) is not None
        ):
            heapq.heappush(heap, (rank, left, right, ends[right]))

    for position in range(size):
        push_candidate(position)
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if is_token_start[left] and is_token_start[right] and ends[right] == end:
            is_token_start[right], ends[left], previous[end] = False, end, left
            push_candidate(left)
            push_candidate(previous[left])
    return is_token_start

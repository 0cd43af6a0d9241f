"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stormlane.llm.arrays import (
    concat_lists_by_segment,
    to_list_array,
    lengths_to_offsets,
    split_at_pre_token_boundaries,
)
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
_MEMORY_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 500
_PROBE_TEXT = "It's 12 o'clock, isn't it.  New York, of the\n élite. 你好 (world)..."


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes.")
    return Path(path).read_bytes()


@dataclass(frozen=True)
class DocumentTokenizer:
    """Tokenizes texts on executors and appends ``end_id`` to each. Special token strings are encoded as ordinary text."""

    shared: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentTokenizer:
        """Load and broadcast a vocabulary file, which only needs to exist on the driver."""
        return cls(
            spark.sparkContext.broadcast(
                {"definition": read_vocabulary(path).decode()}
            ),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and each text's offset into them."""
        # Workers reuse a broadcast value across tasks, so storing the word cache in it preserves the cache too.
        worker_state = self.shared.value
        if "memory" not in worker_state:
            worker_state["memory"] = _WordCache(worker_state["definition"])
        token_ids = worker_state["memory"].encode(texts)
        lengths = token_ids.value_lengths().to_numpy()
        return np.insert(
            token_ids.flatten().to_numpy(), np.cumsum(lengths), self.end_id
        ), lengths_to_offsets(lengths + 1)


class _WordCache:
    """Caches token ids per word. Falls back to encoding whole texts if tokenization depends on adjacent words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.word_by_word = self._by_word(pa.array([_PROBE_TEXT])).equals(
            self._tokenized(pa.array([_PROBE_TEXT]))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_word(texts) if self.word_by_word else self._tokenized(texts)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_at_pre_token_boundaries(texts)
        return concat_lists_by_segment(
            self._recalled(words.dictionary).take(words.indices), offsets
        )

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        while self.words.nbytes + self.ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        self.words, self.ids = pa.concat_arrays([self.words, misses]), pa.concat_arrays(
            [self.ids, self._tokenized(misses)]
        )
        return self.ids.take(cache_indices)

    def _tokenized(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self.ids[:0]]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                to_list_array(
                    np.array(encoded.ids, np.uint32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(chunks)

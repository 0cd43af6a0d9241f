"""Document quality scoring with a conditional random field that labels each line as good or bad.

Each line has character-class, word and repetition features, plus the same features of the previous and next lines.
A document's score is the length-weighted mean of its lines' probabilities of being good.
"""

from __future__ import annotations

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
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    portions,
    segment_positions,
    segment_sums,
    slice_text_batches,
)
from stormlane.llm.crf import UNKNOWN_LABEL, ChainCrf
from stormlane.llm.expressions import null_to_empty, select_id_and_text
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.3
# Training limits: the number of labelled documents, and the number of lines per document (the longest are kept).
MAX_TRAINING_DOCUMENTS = 4000
MAX_TRAINING_LINES = 24

_CHAIN_LINES = 16
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:'\"()?-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_OWN_FEATURES = len(_CHARACTER_CLASSES) + 7
_FEATURES = 3 * _OWN_FEATURES + 1


@dataclass(frozen=True)
class _LineFeatures:
    """The source ``text`` index, ``length`` and ``features`` of each non-blank line in a batch of texts."""

    text: np.ndarray
    length: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _LineFeatures:
        raw_lines = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
        is_non_blank = pc.not_equal(trimmed, "")
        lines = trimmed.filter(is_non_blank)
        text_indices = pc.list_parent_indices(raw_lines).filter(is_non_blank).to_numpy()
        data, offsets = get_bytes_and_offsets(lines)
        length = pc.utf8_length(lines).to_numpy()
        class_ids = np.zeros(256, np.uint8)
        for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
            class_ids[list(characters.encode())] = class_id
        class_ids = class_ids[data]
        class_counts = [
            segment_sums(class_ids == i + 1, offsets, np.int32)
            for i in range(len(_CHARACTER_CLASSES))
        ]

        words = pc.ascii_split_whitespace(lines)
        word_ids = _dictionary_indices(words.flatten())
        line_indices = pc.list_parent_indices(words).to_numpy()
        word_count = words.value_lengths().to_numpy()
        line_word_keys = line_indices << 32 | word_ids
        consecutive_repeats, total_repeats = (
            np.bincount(line_indices[1:][keys[1:] == keys[:-1]], minlength=len(lines))
            for keys in (line_word_keys, np.sort(line_word_keys))
        )
        is_duplicate_line = np.ones(len(lines))
        is_duplicate_line[
            np.unique(
                text_indices << 32 | _dictionary_indices(lines), return_index=True
            )[1]
        ] = 0
        features = [
            *(4 * np.sqrt(count / length) for count in class_counts),
            4 * consecutive_repeats / word_count,
            4 * total_repeats / word_count,
            np.log(length / word_count),
            np.log(length) / 2,
            np.isin(data[offsets[1:] - 1], list(b'.?"')),
            class_ids[offsets[:-1]] == 1,
            is_duplicate_line,
        ]
        return cls(text_indices, length, np.column_stack(features))


@dataclass(frozen=True)
class LineModel:
    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_lines: int = MAX_TRAINING_LINES,
    ) -> LineModel:
        """Train on ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1, sampling documents by a hash of the id.

        All lines of a good document are labelled good. In a bad document, lines of at least average length are
        labelled bad and the rest are unlabelled. Documents are concatenated into chains so that the model sees
        transitions in quality.

        Null labels, conflicting labels and labels with no matching document are ignored. If no labels remain, every
        line scores 0.5.
        """
        valid_labels = labels.where(F.col("quality").isin(0, 1)).join(
            documents.select("doc_id"), "doc_id", "semi"
        )
        consistent_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.avg("quality").alias("quality"))
            .where(F.col("quality").isin(0, 1))
        )
        sampled_labels = consistent_labels.orderBy(
            F.xxhash64("doc_id"), "doc_id"
        ).limit(max_documents)
        labelled = select_id_and_text(documents).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = labelled.select(
            F.xxhash64("doc_id", "text").alias("draw"), "text", "quality"
        ).mapInArrow(
            lambda batches: _extract_training_lines(batches, max_lines),
            "draw long, lines binary",
        )
        sample = examples.distinct().orderBy("draw").limit(max_documents).collect()
        matrix = np.frombuffer(b"".join(row.lines for row in sample)).reshape(
            -1, _OWN_FEATURES + 1
        )
        if not len(matrix):
            return cls(ChainCrf(np.zeros(_FEATURES), np.zeros((2, 2))))
        chain_ids = np.arange(len(matrix)) // _CHAIN_LINES
        return cls(
            ChainCrf.fit(
                _add_context_features(matrix[:, :-1], chain_ids),
                matrix[:, -1],
                np.bincount(chain_ids),
            )
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the document quality score, from 0 to 1. Null, empty or blank text scores 0."""
        crf = self.crf

        @F.arrow_udf("double")
        def document_quality(texts: pa.Array) -> pa.Array:
            scores = []
            for num_texts, lines, p_good in _score_line_batches(texts, crf):
                total_lengths = np.bincount(lines.text, lines.length, num_texts)
                scores.append(
                    np.bincount(lines.text, lines.length * p_good, num_texts)
                    / np.maximum(total_lengths, 1)
                )
            return pa.array(np.concatenate(scores).clip(0, 1))

        return document_quality(null_to_empty(text))

    def line_scores(self, text: ColumnOrName) -> Column:
        """Return an array with each non-blank line's probability of being good."""
        crf = self.crf

        @F.arrow_udf("array<double>")
        def line_quality(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_list_array(
                        p_good,
                        lengths_to_offsets(
                            np.bincount(lines.text, minlength=num_texts)
                        ),
                    )
                    for num_texts, lines, p_good in _score_line_batches(texts, crf)
                ]
            )

        return line_quality(null_to_empty(text))


def classify(
    documents: DataFrame, model: LineModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label (1 if the score is at least ``min_score``).

    Rows are scored independently using only their text, regardless of id. Other columns are dropped.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: LineModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that ``classify`` predicts to be good, preserving all columns."""
    return documents.where(model.score("text") >= min_score)


def _score_line_batches(
    texts: pa.Array, crf: ChainCrf
) -> Iterator[tuple[int, _LineFeatures, np.ndarray]]:
    """For each slice, yield the number of texts, their line features, and each line's probability of being good."""
    for row_slice in portions(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        lines = _LineFeatures.of(texts[row_slice])
        features = _add_context_features(lines.features, lines.text)
        yield row_slice.stop - row_slice.start, lines, crf.marginals(
            features, np.bincount(lines.text)
        )


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _add_context_features(features: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term, padding chain boundaries with the line itself."""
    indices = np.arange(len(chain_ids))
    prev_indices = indices - (np.diff(chain_ids, prepend=-1) == 0)
    next_indices = indices + (np.diff(chain_ids, append=-1) == 0)
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(chain_ids)),
        ]
    )


def _extract_training_lines(
    batches: Iterator[pa.RecordBatch], max_lines: int
) -> Iterator[pa.RecordBatch]:
    """Serialise each document's longest lines, in their original order, as a matrix of features followed by a label."""
    for batch in slice_text_batches(batches):
        lines = _LineFeatures.of(batch["text"])
        line_counts = np.bincount(lines.text, minlength=len(batch))
        is_long = (
            lines.length * line_counts[lines.text]
            >= np.bincount(lines.text, lines.length)[lines.text]
        )
        labels = np.where(
            batch["quality"].to_numpy()[lines.text] == 1,
            1,
            np.where(is_long, 0, UNKNOWN_LABEL),
        )
        selected_indices = np.sort(
            np.lexsort((-lines.length, lines.text))[
                segment_positions(line_counts) < max_lines
            ]
        )
        matrix = np.column_stack([lines.features, labels])[selected_indices]
        offsets = lengths_to_offsets(
            np.minimum(line_counts, max_lines) * matrix.shape[1]
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "lines": to_binary_array(matrix.ravel(), offsets)}
        )

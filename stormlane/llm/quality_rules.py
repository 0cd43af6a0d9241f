"""Quality filtering based on text statistics and a hashed n-gram likelihood ratio.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted texts and one on the full raw corpus
(as in Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's score is its
mean log-likelihood ratio per n-gram. Texts similar to the trusted set score about 0 or above; texts whose n-grams
occur only in the raw corpus score far lower. Once the ratios are fitted, scoring requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import sum_columns, with_expensive_columns
from stormlane.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    nest_row_with_columns,
    nested_literal,
    let,
    find_all_matches,
    null_to_empty,
    split_words,
)

NUM_BUCKETS = 32_768
# Additive smoothing per bucket for both models, so that rare n-grams have negligible weight.
PSEUDO_COUNT = 5.0
# Documents are kept unless their n-grams are, on average, over a third less likely in trusted text than in raw text.
MIN_LOG_RATIO = -0.4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_WINDOW_SIZE = 3
# A bigram hash XORs the first token's hash with the high bits of the second's, which makes it order-sensitive.
_BIGRAM_SHIFT = 15
# Log ratios are stored as fixed-point integers, so that their sums are exact on any machine.
_FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class NgramRatios:
    """The log ratio of each n-gram bucket's relative frequency in trusted text to that in the raw corpus."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls, corpus_df: DataFrame, trusted_df: DataFrame, num_buckets: int = NUM_BUCKETS
    ) -> NgramRatios:
        """Fit the ratios on every ``text`` in both DataFrames. If either has no tokens, all ratios are 1."""
        if num_buckets.bit_count() != 1:
            raise ValueError("The number of buckets must be a power of two.")
        texts_df = corpus_df.select("text", F.lit(False).alias("trusted")).union(
            trusted_df.select("text", F.lit(True))
        )
        tokens_df = with_expensive_columns(
            texts_df, tokens=find_all_matches("text", _TOKEN_PATTERN)
        ).select("trusted", "tokens", F.posexplode("tokens"))
        next_token = F.get("tokens", F.col("pos") + 1)
        buckets = _ngram_buckets(
            F.hash("col"),
            F.when(next_token.isNotNull(), F.hash(next_token)),
            num_buckets,
        )
        by_bucket = tokens_df.select(
            "trusted", F.explode(F.array(*buckets)).alias("bucket")
        ).groupBy("bucket")
        counts = by_bucket.agg(
            F.count_if("trusted"), F.count_if(~F.col("trusted"))
        ).collect()
        trusted_total = sum(row[1] for row in counts)
        raw_total = sum(row[2] for row in counts)
        log_ratios = [0] * num_buckets
        if min_total := min(trusted_total, raw_total):
            smoothing = PSEUDO_COUNT / min_total
            for bucket, trusted_count, raw_count in counts:
                ratio = (trusted_count / trusted_total + smoothing) / (
                    raw_count / raw_total + smoothing
                )
                log_ratios[bucket] = round(_FIXED_POINT_SCALE * math.log(ratio))
        return cls(tuple(log_ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""

        def mean_log_ratio(hashes: Column, log_ratios: Column) -> Column:
            def score_token(token_hash: Column, next_hash: Column) -> Column:
                return sum_columns(
                    log_ratios[bucket]
                    for bucket in _ngram_buckets(
                        token_hash, next_hash, len(self.log_ratios)
                    )
                )

            num_ngrams = 2.0 * F.greatest(F.size(hashes), F.lit(1))
            return array_sum(F.zip_with(hashes, _array_tail(hashes), score_token)) / (
                _FIXED_POINT_SCALE * num_ngrams
            )

        hashes = F.transform(
            find_all_matches(text, _TOKEN_PATTERN), lambda token: F.hash(token)
        )
        lookup_table = nested_literal(self.log_ratios, "array<long>")
        return let(
            hashes,
            lambda hashes: let(
                lookup_table, lambda log_ratios: mean_log_ratio(hashes, log_ratios)
            ),
        )


def evaluate_quality(
    documents: DataFrame, ratios: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's ``doc_id``, ``compute_text_statistics`` fields, ``base_failed``, ``kept`` and ``log_ratio``.

    A text fails the base rules if it has fewer than 50 words or over half of them are in repeated windows. It is kept
    if it passes and scores at least ``min_log_ratio``. Null text is treated as empty: all zeros, and not kept. Rows
    are evaluated independently, regardless of id. Other columns are dropped.
    """
    evaluated_df = _with_quality_columns(
        documents.select("doc_id", "text"), ratios, min_log_ratio
    )
    return evaluated_df.select(
        "row.doc_id", "statistics.*", "base_failed", "kept", "log_ratio"
    )


def filter_by_rules(
    documents: DataFrame, ratios: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all their columns."""
    return (
        _with_quality_columns(documents, ratios, min_log_ratio)
        .where("kept")
        .select("row.*")
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in three-word windows that occur more than once.
    """

    def build_statistics(words: Column, lines: Column) -> Column:
        statistics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in statistics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(
            non_blank_lines, lambda lines: build_statistics(words, lines)
        ),
    )


def _with_quality_columns(
    documents: DataFrame, ratios: NgramRatios, min_log_ratio: float
) -> DataFrame:
    text = null_to_empty("text")
    n_words = F.col("statistics.n_words")
    n_repeat_words = F.col("statistics.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    scored_df = nest_row_with_columns(
        documents,
        statistics=compute_text_statistics(text),
        log_ratio=ratios.score(text),
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _ngram_buckets(
    token_hash: Column, next_hash: Column, num_buckets: int
) -> list[Column]:
    """Return a token's unigram and bigram buckets. The last token is paired with an end-of-text sentinel."""
    bigram_hash = token_hash.bitwiseXOR(
        F.shiftright(F.coalesce(next_hash, F.lit(-1)), _BIGRAM_SHIFT)
    )
    return [
        ngram_hash.bitwiseAND(num_buckets - 1)
        for ngram_hash in (token_hash, bigram_hash)
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows by sorting, which is O(n log n) however repetitive the text is.

    The first pass sorts only integer keys, with a window's hash in the high bits and its start index in the low bits.
    The few windows that share a hash are then compared word by word.
    """

    def find_candidate_starts(sorted_keys: Column) -> Column:
        def pair_if_same_hash(a: Column, b: Column) -> Column:
            return F.when(F.shiftright(a.bitwiseXOR(b), 32) == 0, F.array(a, b))

        candidate_keys = F.array_distinct(
            F.flatten(
                F.array_compact(
                    F.zip_with(sorted_keys, _array_tail(sorted_keys), pair_if_same_hash)
                )
            )
        )
        return F.transform(
            candidate_keys, lambda key: key.bitwiseAND(2**31 - 1).cast("int")
        )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array(*(words[start + n] for n in range(_WINDOW_SIZE))).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return (window["words"] == F.get(sorted_windows, i - 1)["words"]) | (
                window["words"] == F.get(sorted_windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(_WINDOW_SIZE)
                ),
            )
        )

    windows = F.arrays_zip(
        *(
            F.slice(words, 1 + n, F.size(words) - _WINDOW_SIZE + 1)
            for n in range(_WINDOW_SIZE)
        )
    )
    packed_keys = F.transform(
        windows, lambda window, i: F.shiftleft(F.xxhash64(window), 32).bitwiseOR(i)
    )
    sorted_candidates = F.sort_array(
        F.transform(let(F.sort_array(packed_keys), find_candidate_starts), build_window)
    )
    return let(let(sorted_candidates, find_repeated_starts), count_covered_words)


def _array_tail(array: Column) -> Column:
    return F.slice(array, 2, F.size(array))

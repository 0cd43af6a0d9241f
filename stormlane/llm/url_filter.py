"""Apply URL allowlists and blocklists of any size, using a blocked Bloom filter ahead of an exact hash join.

A list contains rules, which match a host, its subdomains and a path prefix, as well as individual canonical URLs.
Each page is exploded into the few lookup keys it could match. The Bloom filter, at about 20 bits per entry, discards
nearly all unlisted keys; only the remainder reach the join, which removes the false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName, all_of, with_expensive_columns
from stormlane.llm.expressions import ascii_lower, nested_literal, null_to_empty
from stormlane.operators.joins import lookup
from stormlane.scratch import MaterializedTable, materialize

ALLOW, BLOCK = "allow", "block"
# Keeps the Bloom filter's false positive rate below 0.1%.
BITS_PER_ENTRY = 20

_WORDS_PER_BLOCK = 8
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid)=|^$"


def extract_host(url: ColumnOrName) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is no ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: ColumnOrName) -> Column:
    """Strip the scheme, user info, default port, ``www.``, trailing slash, tracking parameters and fragment from a URL.

    The remaining query parameters are sorted. The result starts with ``//``, so it cannot collide with a rule key,
    and is null for a URL without a host.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    query_params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(
                query_params, lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN)
            )
        ),
        "&",
    )
    return F.when(
        host != "",
        F.concat(
            F.lit("//"), host, F.rtrim(extract_path(url), F.lit("/")), F.lit("?"), query
        ),
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter table of 512-bit blocks. A ``key`` sets one bit per word of one block, so a probe is one lookup."""

    blocks: MaterializedTable
    block_count: int

    @classmethod
    def of(
        cls, entries: MaterializedTable, bits_per_entry: float = BITS_PER_ENTRY
    ) -> BlockedBloomFilter:
        block_count = max(
            1, math.ceil(entries.count * bits_per_entry / (64 * _WORDS_PER_BLOCK))
        )
        word_aggs = [
            F.bit_or(mask).alias(word) for word, mask in _build_bit_masks().items()
        ]
        return cls(
            materialize(
                _with_bloom_hashes(entries.rows, block_count)
                .groupBy("block")
                .agg(*word_aggs),
                "bloom",
            ),
            block_count,
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose ``key`` was added to the filter, plus a few false positives."""
        probed_df = lookup(
            _with_bloom_hashes(df, self.block_count), self.blocks, ["block"], "inner"
        )
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _build_bit_masks().items()
        )
        return probed_df.where(all_bits_set).select(df.columns)


def _with_bloom_hashes(df: DataFrame, block_count: int) -> DataFrame:
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64("key"), block_count),
            "bits": F.xxhash64(F.lit(1), "key"),
        }
    )


def _build_bit_masks() -> dict[str, Column]:
    return {
        f"word_{i}": F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))")
        for i in range(_WORDS_PER_BLOCK)
    }


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: float = BITS_PER_ENTRY,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``canonical_url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. The longest matching rule takes precedence; ties go to a
    block rule, then to the lexicographically last rule. If no rule matches, ``rule`` is null and the page is blocked
    if its canonical URL equals that of a ``url`` in ``blocked_urls``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules without a host or verdict
    are ignored, and a null path matches every path. Duplicate pages and null ids are preserved; list entries are
    deduplicated. Other columns are dropped.
    """
    entries = materialize(_build_rule_entries(rules, blocked_urls), "url-list")
    parsed_df = with_expensive_columns(
        pages.select("page_id", "url"),
        host=extract_host("url"),
        path=extract_path("url"),
        canonical_url=canonical_url("url"),
    )
    page_key = F.struct("page_id", "url").alias("page")
    keys_df = parsed_df.select(
        page_key, F.explode(_build_lookup_keys(entries.rows)).alias("key")
    )
    candidates_df = BlockedBloomFilter.of(entries, bits_per_entry).possible_hits(
        keys_df
    )
    entries_df = entries.rows.select("key", "rule", "blocks")
    build_side_df = (
        entries_df if entries.fits_broadcast else entries_df.hint("shuffle_hash")
    )
    matches_df = lookup(
        candidates_df, entries.narrowed(build_side_df), ["key"], "inner"
    )
    best_match_df = matches_df.groupBy("page").agg(
        F.max(F.struct(F.length("rule"), "blocks", "rule")).alias("best")
    )
    verdict = F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW).alias("verdict")
    joined_df = parsed_df.select(page_key, "host", "path", "canonical_url").join(
        best_match_df, "page", "left"
    )
    return joined_df.select(
        "page.page_id", "host", "path", "best.rule", verdict, "canonical_url"
    )


def _build_rule_entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    rule = F.concat(ascii_lower("host"), null_to_empty("path"))
    entries_df = rules.where(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        rule.alias("key"),
        rule.alias("rule"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length(null_to_empty("path")).alias("path_length"),
    )
    if blocked_urls is not None:
        urls_df = blocked_urls.select(
            canonical_url("url").alias("key"), F.lit(True).alias("blocks")
        )
        entries_df = entries_df.unionByName(urls_df, allowMissingColumns=True)
    return entries_df.distinct()


def _build_lookup_keys(entries_df: DataFrame) -> Column:
    """Build a page's join keys: its canonical URL, and its host suffix plus path prefix for each rule shape.

    A shape is a (host label count, path length) pair. Both are small integers, so there are few enough distinct
    shapes to collect to the driver however long the list is.
    """
    shapes = [
        row.asDict()
        for row in entries_df.select("labels", "path_length")
        .dropna()
        .distinct()
        .collect()
    ]
    applicable_shapes = F.filter(
        nested_literal(shapes, "array<struct<labels: int, path_length: int>>"),
        lambda shape: shape["path_length"] <= F.length("path"),
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(domain, F.left("path", shape["path_length"]))

    keys = F.array_append(
        F.array_distinct(F.transform(applicable_shapes, build_key)),
        F.col("canonical_url"),
    )
    return F.when(F.col("host") != "", keys)

"""Test URL rules and blocklists against hand-written expected verdicts."""

import pytest
from pyspark.sql import functions as F

from stormlane.llm.url_filter import BITS_PER_ENTRY, BlockedBloomFilter, classify_urls
from stormlane.scratch import materialize
from tests.llm.support import to_multiset, with_conflicting_columns
from tests.support import make_df

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
RULE_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("tie.net", "/a", "allow"),
    ("net", "/abcde", "block"),
    ("all.com", None, "block"),
    (None, "/", "block"),
    ("com", "/", None),
]
BLOCKED_URLS = [
    "http://www.spam.com/offer/?b=2&a=1",
    "https://example.org/kept",
    None,
    "no scheme",
]
# Each case is an input URL followed by its expected host, path, matched rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org/kept", "example.org", "/kept", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("a://É.borg/", "É.borg", "/", None, "allow"),
    ("http://tie.net/abcdef", "tie.net", "/abcdef", "net/abcde", "block"),
    ("http://x.all.com#/", "x.all.com", "", "all.com", "block"),
    (
        "https://SPAM.com:443/offer?a=1&utm_source=x&b=2#top",
        "spam.com:443",
        "/offer",
        None,
        "block",
    ),
    ("https://spam.com/offer?a=2&b=2", "spam.com", "/offer", None, "allow"),
    ("x?next=http://a.org/b://c", "a.org", "/b://c", "org/", "allow"),
    (
        "http://" + "a." * 20_000 + "org/" + "b" * 50_000,
        "a." * 20_000 + "org",
        "/" + "b" * 50_000,
        "org/",
        "allow",
    ),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def table(spark, schema, rows):
    return with_conflicting_columns(
        make_df(spark, schema, (dict(zip(schema, row)) for row in rows))
    )


@pytest.mark.parametrize(
    "bits_per_entry", [BITS_PER_ENTRY, 0.01], ids=["roomy filter", "saturated filter"]
)
def test_classifies_urls_by_rules_and_blocklist(spark, either_size, bits_per_entry):
    rows = [*enumerate(CASES), (0, CASES[0]), (0, CASES[2]), (None, CASES[1])]
    blocklist_rows = [
        (None, url)
        for url in [*BLOCKED_URLS, *(f"http://other.com/{n}" for n in range(2000))]
    ]
    pages_df = table(spark, PAGE_SCHEMA, [(page_id, case[0]) for page_id, case in rows])
    classified_df = classify_urls(
        pages_df,
        table(spark, RULE_SCHEMA, RULES),
        table(spark, PAGE_SCHEMA, blocklist_rows),
        bits_per_entry,
    )
    assert to_multiset(classified_df.drop("canonical_url")) == to_multiset(
        (page_id, *case[1:]) for page_id, case in rows
    )


def test_handles_empty_tables(spark):
    assert classify_urls(
        table(spark, PAGE_SCHEMA, []), table(spark, RULE_SCHEMA, RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        table(spark, PAGE_SCHEMA, [(1, "http://a.org/")]), table(spark, RULE_SCHEMA, [])
    )
    assert to_multiset(unmatched_df.select("rule", "verdict")) == to_multiset(
        [(None, "allow")]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).select("id", F.col("id").cast("string").alias("key"))
    bloom_filter = BlockedBloomFilter.of(
        materialize(keys_df.where("id < 20000"), "keys")
    )
    hit_counts = dict(
        bloom_filter.possible_hits(keys_df)
        .groupBy(F.col("id") < 20_000)
        .count()
        .collect()
    )
    assert hit_counts[True] == 20_000 and 0 < hit_counts[False] < 100

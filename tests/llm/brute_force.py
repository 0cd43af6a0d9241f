"""Plain Python reference implementations of the operators, and edge-case texts to compare them on."""

from __future__ import annotations

import functools
import hashlib
import re
import struct
from collections import Counter
from collections.abc import Callable, Sequence

import tiktoken
import xxhash
from tokenizers import Tokenizer

from stormlane.llm import bpe
from stormlane.llm.tokenizing import vocabulary_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PII_TYPES = ("email", "ip", "card", "phone")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "It's 5 o'clock, isn't it?  We'll see...\n\n  They've   gone. ",
    "Éa ÉA straße İi ΟΔΟΣ e\u0301 \u0301x",
    "a\u00a0b \u00a0 c \u2003d \u3000 \u0085e \x1c f\x00g",
    "你好，世界。 😀 👩\u200d👩\u200d👧 привет, мир.",
    "<|endoftext|> a<|startoftext|>.",
    "1.5, a.,b x.y.z 's 'S",
    "ab" * 3000,
    "la " * 5000,
    " " * 500 + "x" + "\n" * 300,
]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@functools.cache
def rank_encoding() -> tiktoken.Encoding:
    table = bpe.load_ranks(vocabulary_path(RANK_FILE))
    ranks = dict(zip(table["token"].to_pylist(), table["id"].to_pylist()))
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 4) -> int:
    lower_words = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(lower_words[i : i + shingle_size])
        for i in range(max(len(lower_words) - shingle_size + 1, bool(lower_words)))
    ]
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles)
    )


def find_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the smallest ID in each row's connected component. ``has_edge`` takes two row indices."""
    labels = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if labels[a] != labels[b] and has_edge(a, b):
                old_label, new_label = labels[a], labels[b]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return [
        min(doc_id for doc_id, other_label in zip(ids, labels) if other_label == label)
        for label in labels
    ]


def text_statistics(text: str | None) -> dict[str, int]:
    word_list = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(word_list, word_list[1:], word_list[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(word_list),
        "word_chars": sum(map(len, word_list)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    spans = [
        (match.start(), type_index, match.end())
        for type_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [
        (PII_TYPES[type_index], start, end) for start, type_index, end in sorted(spans)
    ]

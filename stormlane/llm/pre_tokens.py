"""The pre-tokenization regex for byte-level BPE.

Which characters count as letters, numbers and whitespace depends on the regex engine's Unicode version, and a single
mismatch changes a text's token ids. The character classes are therefore expanded to match tiktoken's engine.
"""

from __future__ import annotations

import functools
import re
import sys

import numpy as np
import tiktoken

_SURROGATES = range(0xD800, 0xE000)


@functools.cache
def splitter() -> re.Pattern:
    """Return the regex matching the pre-tokens that the public byte-level vocabularies were trained on."""
    letter, number, space = map(_expand_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    word_pattern = rf" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d|{word_pattern}|[{space}]+(?![^{space}])|[{space}]+"
    )


def _expand_character_class(character_class: str) -> str:
    """Expand a class into code point ranges. An encoding without merges returns only the bytes its pattern matches."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=f"{character_class}+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    matched_text = encoding.decode(
        encoding.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    )
    matched_code_points = np.frombuffer(matched_text.encode("utf-32-le"), "<u4")
    ranges = np.split(
        matched_code_points, np.flatnonzero(np.diff(matched_code_points) > 1) + 1
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in ranges)

"""The pre-tokenization regex for BPE rank files, aligned with tiktoken's character classes.

Each regex engine bundles its own Unicode version. A character that only one engine classifies as a
letter would be split differently by the two, producing different token ids.
"""

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

from blotter.llm.arrays import run_starts
from blotter.llm.pieces import SPLIT_PATTERN

_CLASSES = (r"\p{L}", r"\p{N}")
_SURROGATES = slice(0xD800, 0xE000)


def _matched_by_tiktoken(pattern: str, characters: str) -> set[str]:
    """Return the characters that match ``pattern`` in tiktoken's regex engine.

    With a byte-only vocabulary, an encode/decode round trip keeps only the matched text.
    """
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return set(encoding.decode(encoding.encode_ordinary(characters)))


def _to_regex_ranges(characters: set[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)), np.int64)
    is_start = run_starts(code_points - np.arange(len(code_points)))
    ranges = zip(
        code_points[is_start].tolist(), code_points[np.roll(is_start, -1)].tolist()
    )
    return "".join(rf"\U{first:08X}-\U{last:08X}" for first, last in ranges)


@cache
def aligned_split_pattern() -> str:
    """Rewrite ``SPLIT_PATTERN`` so that the ``regex`` package matches the same text as tiktoken."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    characters = code_points.tobytes().decode("utf-32-le")
    pattern = SPLIT_PATTERN
    for char_class in _CLASSES:
        actual = set(regex.findall(char_class, characters))
        expected = _matched_by_tiktoken(char_class, characters)
        aligned = f"[{char_class}{_to_regex_ranges(expected - actual)}]"
        if actual - expected:
            aligned = f"[{aligned}--[{_to_regex_ranges(actual - expected)}]]"
        pattern = pattern.replace(char_class, aligned)
    return f"(?V1){pattern}"

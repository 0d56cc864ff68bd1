"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_repeated_spans(docs: list[tuple], size: int) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, text)`` per row after span deduplication."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in word_ngrams(split_words(text), size) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + size))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


def build_shingles(text: str | None, size: int) -> set:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return set(word_ngrams(words, min(size, len(words)))) if words else set()


def jaccard_components(
    docs: list[tuple], size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id)`` per row."""
    shingle_sets = [build_shingles(text, size) for _, text in docs]
    components = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and components[a] is not components[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    member_ids = [
        [docs[row][0] for row in component if docs[row][0] is not None]
        for component in components
    ]
    return [
        (doc[0], len(shingles), min(ids, default=None))
        for doc, shingles, ids in zip(docs, shingle_sets, member_ids)
    ]


def jaccard_edges(docs: list[tuple]) -> list[tuple]:
    """Return ``(row_a, row_b, overlap, union)`` for pairs with word 5-gram Jaccard >= 0.8."""
    shingle_sets = list(enumerate(build_shingles(text, 5) for _, text in docs))
    counts = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, overlap, size_sum - overlap)
        for a, b, overlap, size_sum in counts
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= 80 * pair[3]]


def distance_within(pattern: list, text: list) -> int:
    """Return the minimum edit distance between ``pattern`` and any contiguous span of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev, costs = costs, [i]
        for j, token in enumerate(text):
            costs.append(
                min(prev[j] + (pattern_token != token), prev[j + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def find_seed_spans(text: str | None) -> list[tuple]:
    """Return ``(kind, start, end)`` for each PII regex match that passes validation."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: all(
            int(octet) <= 255 for octet in value.split(".")
        ),
        "card": lambda value, digits: 16 <= len(digits) <= 19 and _passes_luhn(digits),
        "phone": lambda value, digits: 8 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        if {"email": "@", "ip": "."}.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]


def compute_base_metrics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        base_failed,
    )


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard

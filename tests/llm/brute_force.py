"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

import xxhash

Texts = Mapping[int, str | None]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def find_phrase_positions(text: str | None, phrase: str) -> list[int]:
    phrase_words = tuple(tokenize_words(phrase))
    ngrams = windows(tokenize_words(text), len(phrase_words))
    return [start for start, ngram in enumerate(ngrams) if ngram == phrase_words]


def compute_quality_signals(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 5))
    duplicate_starts = [
        start
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in duplicate_starts for offset in range(5)}),
    )


def remove_duplicate_substrings(
    texts: Texts, length: int
) -> dict[int, tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = len(re.findall(b"\1+", removal_mask)), remaining
    return result


def compute_simhash(text: str | None) -> int:
    words = split_on_whitespace(lower(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in components:
                components[node] = root
                fingerprint = fingerprints[node]
                frontier += [
                    n
                    for n in fingerprints
                    if (fingerprints[n] ^ fingerprint).bit_count() <= max_distance
                ]
    return components


def deduplicate_lines(texts: Texts, threshold: str, shingle_size: int) -> Texts:
    seen, result = [], {}
    for doc_id in sorted(texts):
        retained_lines = []
        for line in (texts[doc_id] or "").split("\n"):
            words = split_on_whitespace(line.lower())
            shingles = (
                set(windows(words, min(shingle_size, len(words)))) if words else set()
            )
            similarities = (
                Fraction(len(shingles & other), len(shingles | other)) for other in seen
            )
            if not any(jaccard >= Fraction(threshold) for jaccard in similarities):
                retained_lines.append(line)
            if shingles:
                seen.append(shingles)
        result[doc_id] = None if texts[doc_id] is None else "\n".join(retained_lines)
    return result


def edit_distance(first: Sequence, second: Sequence) -> int:
    row = list(range(len(second) + 1))
    for i, item in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(
                    previous_row[j] + (item != other),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, volume: float, max_epochs: float
) -> dict:
    targets, uncapped, remaining_budget = {}, set(sizes), volume * sum(sizes.values())
    while uncapped:
        scale = remaining_budget / sum(weights[source] for source in uncapped)
        capped = {s for s in uncapped if scale * weights[s] > max_epochs * sizes[s]}
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining_budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets

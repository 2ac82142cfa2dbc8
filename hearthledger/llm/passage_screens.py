"""Prune seed occurrences, and then pairs of them, that cannot be part of a duplicate passage.

Each row holds the words within ``rule.reach`` of the seed, and rows are compared by word bigrams.
Every filter is a necessary condition for a passage, so it saves time without changing the results.
"""

import math
from dataclasses import dataclass

import numpy as np

from hearthledger.llm.arrays import run_start_mask, stable_argsort
from hearthledger.llm.coded_texts import BLANK, OTHER_BLANK
from hearthledger.llm.hashing import mix_bits
from hearthledger.llm.passage_rule import PassageConfig

# Above this limit, bigrams share bitmaps, which only adds a few false positive pairs.
_BITMAPS = 1 << 14
_ALIGNMENT_BATCH_SIZE = 256
_EPSILON = 1e-9
_NO_SOURCES = np.empty((3, 0), np.int64)


def find_candidate_rows(
    rule: PassageConfig, words: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the rows that share enough bigrams with all other documents combined to form a passage.

    Returns the row indices and their bigram ids. Ids start at 1 and differ on each side of the seed;
    0 marks a bigram that cannot be in a passage. Dropping a row also removes its bigrams, so pruning
    repeats until a pass removes few of them. No pairwise comparison is performed.
    """
    rows = np.arange(len(words))
    bigrams = _encode_bigrams(rule, words)
    doc_ranks = np.cumsum(run_start_mask(doc_ids), dtype=np.int32)[:, None]
    while len(rows):
        vocab_size = bigrams.max() + 1
        previous_count = np.count_nonzero(bigrams)
        doc_by_bigram = np.zeros(vocab_size, np.int32)
        in_multiple_docs = np.zeros(vocab_size, bool)
        doc_by_bigram[bigrams] = doc_ranks[rows]
        in_multiple_docs[
            bigrams[(doc_by_bigram[bigrams] != doc_ranks[rows]) & (bigrams > 0)]
        ] = True
        is_shared = in_multiple_docs[bigrams]
        has_min_bigrams = np.count_nonzero(is_shared, axis=1) >= rule.min_twins
        rows = rows[has_min_bigrams]
        bigrams = bigrams[has_min_bigrams]
        is_shared = is_shared[has_min_bigrams]
        if len(rows):
            bigrams *= is_shared & _in_dense_span(rule, is_shared)
        if np.count_nonzero(bigrams) >= 0.9 * previous_count:
            break
    is_candidate = bigrams.any(axis=1)
    return rows[is_candidate], bigrams[is_candidate]


@dataclass(frozen=True)
class TwinIndex:
    """Bitmap index of the rows that contain each bigram at least once, twice and so on.

    Occurrences are counted outward from the seed. At each position, ``once`` points to the bitmap
    for the bigram's first occurrence and ``as_often`` to the bitmap for the current one. Without
    these counts, a few repeats of a word would match any number of repeats.
    """

    rule: PassageConfig
    once: np.ndarray
    as_often: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, rule: PassageConfig, bigrams: np.ndarray) -> "TwinIndex":
        """Build the index from the bigrams returned by ``find_candidate_rows``."""
        outward_order = np.append(
            np.arange(rule.reach)[::-1], np.arange(rule.reach, bigrams.shape[1])
        )
        rows, indices = np.nonzero(bigrams[:, outward_order])
        columns = outward_order[indices]
        order = stable_argsort(bigrams[rows, columns].astype(np.int64))
        rows = rows[order]
        columns = columns[order]
        indices = np.arange(len(order))
        bigram_ids = bigrams[rows, columns]
        first_idx = np.maximum.accumulate(indices * run_start_mask(bigram_ids, rows))
        slots = _numbered(indices - first_idx << 32 | bigram_ids) % _BITMAPS + 1

        first_slots, occurrence_slots = np.zeros(
            (2, *bigrams.shape), np.min_scalar_type(_BITMAPS)
        )
        first_slots[rows, columns], occurrence_slots[rows, columns] = (
            slots[first_idx],
            slots,
        )
        bitmaps = np.zeros(
            (slots.max(initial=0) + 1, math.ceil(len(bigrams) / 64)), "<i8"
        )
        np.bitwise_or.at(bitmaps, (slots, rows >> 6), 1 << (rows & 63))
        return cls(rule, first_slots, occurrence_slots, bitmaps)

    def sources(self, row: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Find candidates that share two bigrams a passage length apart with ``row``, and enough in between.

        Returns one column per source: its row index, and the earliest start and latest end that its
        passage can have in ``row``.
        """

        def unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
            return np.unpackbits(
                bitmaps.view(np.uint8), -1, len(candidate_mask), "little"
            )

        def gather_bits(bitmaps: np.ndarray, rows: np.ndarray) -> np.ndarray:
            bits = (1 << (rows & 7)).astype(np.uint8)
            return (bitmaps.view(np.uint8).take(rows >> 3, axis=1) & bits > 0).view(
                np.uint8
            )

        rule = self.rule
        positions = np.flatnonzero(self.once[row])
        width = math.ceil(len(candidate_mask) / 64)
        last_idx = np.searchsorted(
            positions, positions[positions <= rule.reach] + rule.min_words - 2
        )
        last_idx = np.maximum(
            last_idx, np.searchsorted(positions, rule.reach + rule.seed_words - 2)
        )
        if not (last_idx := last_idx[last_idx < len(positions)]).size:
            return _NO_SOURCES
        first_idx = slice(len(last_idx))
        presence = self.bitmaps[self.once[row, positions], :width]
        suffix_or = np.bitwise_or.accumulate(presence[::-1])[::-1]
        candidate_mask = candidate_mask & unpack_bits(
            np.bitwise_or.reduce(presence[first_idx] & suffix_or[last_idx])
        ).view(bool)
        if not (sources := np.flatnonzero(candidate_mask)).size:
            return _NO_SOURCES

        occurrences = self.bitmaps[self.as_often[row, positions], :width]
        count_dtype = np.min_scalar_type(len(positions))
        if 8 * len(sources) < len(candidate_mask):
            counts = gather_bits(occurrences, sources).sum(0, count_dtype)
        else:
            counts = unpack_bits(occurrences).sum(0, count_dtype)[sources]
        if not (sources := sources[counts >= rule.min_twins]).size:
            return _NO_SOURCES

        is_shared = gather_bits(occurrences, sources)
        can_end = gather_bits(presence, sources).view(bool)
        scores = is_shared.cumsum(0, count_dtype) - rule.twin_share * positions[:, None]
        suffix_max = np.maximum.accumulate(np.where(can_end, scores, -np.inf)[::-1])[
            ::-1
        ]
        thresholds = (
            scores[first_idx]
            - is_shared[first_idx]
            + (2 * rule.twin_share - 1 - _EPSILON)
        )
        can_start = can_end[first_idx] & (suffix_max[last_idx] >= thresholds)
        if not (has_valid_start := can_start.any(axis=0)).any():
            return _NO_SOURCES
        end_idx = np.count_nonzero(
            suffix_max >= np.where(can_start, thresholds, np.inf).min(axis=0), axis=0
        )
        return np.array(
            [sources, positions[can_start.argmax(axis=0)], positions[end_idx - 1] + 2]
        )[:, has_valid_start]


def has_passage_alignment(
    rule: PassageConfig, words: np.ndarray, source_words: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Check whether each row of ``source_words`` aligns with ``min_words`` words of that row of ``words``.

    ``bounds`` has one column per pair: the earliest start, the start and end of the exact match to
    extend, and the latest end. Pairs of similar length are aligned in the same batch.
    """
    min_starts, starts, ends, max_ends = bounds
    max_edits = np.ceil((max_ends - min_starts) * (1 / rule.min_identity - 1))
    width = words.shape[1]

    def extend_match(offsets: np.ndarray, step: int, lengths: np.ndarray) -> np.ndarray:
        budget = np.full((lengths.max(initial=0) + 2, 2, len(words)), -np.inf)
        for batch in np.array_split(
            np.argsort(lengths), math.ceil(len(words) / _ALIGNMENT_BATCH_SIZE)
        ):
            length = lengths[batch].max(initial=0)
            positions = (
                offsets[batch]
                + step * np.arange(length + int(max_edits[batch].max()) + 1)[:, None]
            )
            source_batch = source_words[batch, positions % width] * (
                (positions >= 0) & (positions < width)
            )
            budget[: length + 1, :, batch] = _remaining_edit_budget(
                rule, words[batch, positions[:length] % width], source_batch
            )
        return budget

    left = extend_match(starts - 1, -1, starts - min_starts)
    right = extend_match(ends, 1, max_ends - ends)
    min_lengths = rule.min_words - (ends - starts) - np.arange(len(left))[:, None, None]
    suffix_max = np.maximum.accumulate(right[::-1])[::-1]
    budget = left + np.take_along_axis(
        suffix_max, min_lengths.clip(0, len(right) - 1), axis=0
    )
    return (
        budget.max(axis=(0, 1)) + (ends - starts) * (1 - rule.min_identity) >= -_EPSILON
    )


def _numbered(codes: np.ndarray) -> np.ndarray:
    """Map codes to dense ids starting at 1. Equal codes share an id; distinct codes rarely collide."""
    index_bits = len(codes).bit_length()
    keys = mix_bits(codes.view(np.uint64)).view(np.int64) << index_bits | np.arange(
        len(codes)
    )
    keys.sort()
    ids = np.empty(len(codes), np.int32)
    ids[keys & (1 << index_bits) - 1] = np.cumsum(
        run_start_mask(keys >> index_bits), dtype=np.int32
    )
    return ids


def _encode_bigrams(rule: PassageConfig, words: np.ndarray) -> np.ndarray:
    is_valid = (words[:, :-1] != BLANK) & (words[:, 1:] != BLANK)
    next_words = words[:, 1:] << 1
    next_words[:, rule.reach :] |= 1
    bigrams = np.zeros(is_valid.shape, np.int32)
    bigrams[is_valid] = _numbered(
        words[:, :-1][is_valid].astype(np.int64) << 32 | next_words[is_valid]
    )
    return bigrams


def _in_dense_span(rule: PassageConfig, is_shared: np.ndarray) -> np.ndarray:
    """Flag bigrams in a span through the seed with enough length and shared bigrams for a passage."""
    scores = np.zeros((len(is_shared), is_shared.shape[1] + 1))
    np.cumsum(is_shared - rule.twin_share, axis=1, out=scores[:, 1:])
    left = scores[:, rule.reach, None] - scores[:, rule.reach :: -1]
    right = scores[:, rule.reach :] - scores[:, rule.reach, None]

    def find_reachable(
        side_scores: np.ndarray, opposite_scores: np.ndarray
    ) -> np.ndarray:
        suffix_max = np.maximum.accumulate(opposite_scores[:, ::-1], axis=1)[:, ::-1]
        min_lengths = np.maximum(
            rule.min_words - 1 - np.arange(1, side_scores.shape[1]), 0
        )
        is_dense = (
            side_scores[:, 1:] + suffix_max.take(min_lengths, axis=1)
            >= rule.twin_share - 1 - _EPSILON
        )
        return np.logical_or.accumulate(is_dense[:, ::-1], axis=1)

    return np.hstack(
        [find_reachable(left, right), find_reachable(right, left)[:, ::-1]]
    )


def _remaining_edit_budget(
    rule: PassageConfig, words: np.ndarray, source_words: np.ndarray
) -> np.ndarray:
    """Return the largest remaining edit budget for each prefix that ends on a shared bigram.

    Each column of ``words`` is one sequence. The output axes are the prefix length, the side whose
    length determines the budget, and the column. Prefixes followed by another matching word are
    skipped, since the longer prefix has a larger budget.
    """
    budget = np.full((len(words) + 1, 2, words.shape[1]), -np.inf)
    max_edit_rate = 1 - rule.min_identity
    # Store edit distance minus source prefix length, so insertions reduce to a running minimum.
    costs = np.zeros(
        (len(source_words) + 1, words.shape[1]),
        np.min_scalar_type(-len(source_words) - 2),
    )
    previous_matches, bigram_matches = np.zeros((2, *source_words.shape), bool)
    budget[0] = 0
    for length, word in enumerate([*words, OTHER_BLANK]):
        word_matches = source_words == word
        bigram_matches[:-1] &= ~word_matches[1:]
        ends, columns = np.divmod(np.flatnonzero(bigram_matches), words.shape[1])
        if ends.size:
            edits = costs[ends + 1, columns] + ends + 1
            for side, side_length in enumerate((length, ends + 1)):
                np.maximum.at(
                    budget[length, side], columns, max_edit_rate * side_length - edits
                )
        costs[1:], costs[0] = (
            np.minimum(costs[:-1] - word_matches, costs[1:] + 1),
            length + 1,
        )
        for power in range(len(source_words).bit_length()):
            costs[1 << power :] = np.minimum(
                costs[1 << power :], costs[: -(1 << power)]
            )
        bigram_matches = word_matches & previous_matches
        previous_matches[1:] = word_matches[:-1]
    return budget

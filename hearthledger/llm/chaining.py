"""Chain the exact matches between two texts, and align the texts along a chain.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison"
(2005); extension follows Zhang et al., "A greedy algorithm for aligning DNA sequences" (2000).
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from hearthledger.llm.arrays import run_start_mask
from hearthledger.llm.hashing import window_hashes


class Match(NamedTuple):
    """A span of the query text that matches a source span after ``edits`` single-word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        """Sequence identity: one minus the ratio of edits to the length of the longer span."""
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, index)`` entries."""

    def __init__(self, size: int) -> None:
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        while position < len(self._tree):
            self._tree[position] = max(self._tree[position], entry)
            position += position & -position

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self._tree[0]
        while prefix_length:
            max_entry = max(max_entry, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def find_shared_runs(
    query: np.ndarray, source: np.ndarray, k: int, seeds: Sequence[Match]
) -> list[Match]:
    """Find runs of consecutive ``k``-mers shared by two texts.

    A k-mer repeated in the source is matched to the occurrence nearest the diagonal of the
    preceding seed, so repetitive text adds no extra cost. ``seeds`` must be sorted.
    """
    query_hashes = window_hashes(query, k)
    source_hashes = window_hashes(source, k)
    if not len(query_hashes) or not len(source_hashes):
        return []
    hash_bits = (np.append(query_hashes, source_hashes) >> np.uint64(34)).view(
        np.int64
    ) << 32
    source_keys = np.sort(
        hash_bits[len(query_hashes) :] + np.arange(len(source_hashes))
    )
    segment_lengths = np.diff(
        [0, *(seed.start for seed in seeds[1:]), len(query_hashes)]
    )
    diagonals = np.repeat(
        [seed.source_start - seed.start for seed in seeds], segment_lengths
    )
    query_keys = hash_bits[: len(query_hashes)] + np.maximum(
        np.arange(len(query_hashes)) + diagonals, 0
    )
    indices = np.searchsorted(source_keys, query_keys)
    lower = source_keys.take(indices - 1, mode="clip")
    upper = source_keys.take(indices, mode="clip")
    nearest = (
        np.where(query_keys - lower <= upper - query_keys, lower, upper) & 0xFFFFFFFF
    )
    query_pos = np.flatnonzero(query_hashes == source_hashes[nearest])
    source_pos = nearest[query_pos]
    ranks = np.arange(len(query_pos))
    run_starts = np.flatnonzero(run_start_mask(query_pos - ranks, source_pos - ranks))
    runs = np.column_stack(
        [
            query_pos[run_starts],
            source_pos[run_starts],
            np.diff(run_starts, append=len(query_pos)) + k - 1,
        ]
    )
    return [
        Match(start, start + n, source_start, source_start + n)
        for start, source_start, n in runs.tolist()
    ]


def build_collinear_chains(
    anchors: Iterable[Match], gap_cost: float
) -> list[list[Match]]:
    """Group exact matches into collinear chains, with the highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The gap penalty separates into one term per match, so the best predecessor is a prefix-maximum
    query over the matches that have already ended, ordered by source end position.
    """
    anchors = sorted(_merge_on_diagonals(anchors))
    source_ends = sorted({anchor.source_end for anchor in anchors})
    pending = sorted(
        range(len(anchors)), key=lambda index: anchors[index].end, reverse=True
    )
    tree = _MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[index := pending.pop()]
            priority = scores[index] + gap_cost * (candidate.end + candidate.source_end)
            tree.offer(
                bisect_right(source_ends, candidate.source_end), (priority, index)
            )
        priority, index = tree.best(bisect_right(source_ends, anchor.source_start))
        gain = priority - gap_cost * (anchor.start + anchor.source_start)
        scores.append(anchor.end - anchor.start + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match],
    query: Sequence[int],
    source: Sequence[int],
    min_identity: float,
) -> list[Match]:
    """Return the local alignments along ``chain`` with an identity of at least ``min_identity``.

    Each anchor not yet covered is extended in both directions to its best score. It is then merged
    with the previous alignment if the result still meets ``min_identity``, counting every word in
    the gap as an edit.
    """
    penalty = 1 / (1 - min_identity) if min_identity < 1 else float("inf")
    alignments: list[Match] = []
    for anchor in chain:
        prev = alignments[-1] if alignments else Match(0, 0, 0, 0)
        overlap = max(prev.end - anchor.start, prev.source_end - anchor.source_start, 0)
        query_pos = anchor.start + overlap
        source_pos = anchor.source_start + overlap
        if query_pos >= anchor.end:
            continue
        right = _extend_alignment(query[query_pos:], source[source_pos:], penalty)
        left = _extend_alignment(
            query[prev.end : query_pos][::-1],
            source[prev.source_end : source_pos][::-1],
            penalty,
        )
        current = Match(
            query_pos - left.end,
            query_pos + right.end,
            source_pos - left.source_end,
            source_pos + right.source_end,
            left.edits + right.edits,
        )
        if current.start == current.end:
            continue
        while (
            alignments
            and (merged := _join_matches(alignments[-1], current)).identity
            >= min_identity
        ):
            alignments.pop()
            current = merged
        alignments.append(current)
    return alignments


def longest_through(
    seed: Match,
    query: Sequence[int],
    source: Sequence[int],
    min_identity: float,
    window: int,
) -> Match:
    """Return the longest alignment that contains ``seed`` and meets ``min_identity``.

    Searches up to ``window`` words on either side. Unlike greedy extension, this evaluates every
    extension that ends in two matching words, so it does not stop early at a cluster of edits.
    """
    query_arr = np.asarray(query)
    source_arr = np.asarray(source)
    match_matrices = [
        query_arr[: seed.start][::-1][:window, None]
        == source_arr[: seed.source_start][::-1][:window],
        query_arr[seed.end :][:window, None] == source_arr[seed.source_end :][:window],
    ]
    # A word missing from the source costs at least one edit, which bounds each side's extension.
    score_bounds = [
        np.append(0, np.cumsum(matrix.any(axis=1) - min_identity))
        for matrix in match_matrices
    ]
    edit_budget = (seed.end - seed.start) * (1 - min_identity) + 1e-9
    left, right = (
        _prefix_edit_distances(
            matrix[
                : np.flatnonzero(bound + opposite_bound.max() + edit_budget >= 0)[-1]
            ]
        )
        for matrix, bound, opposite_bound in zip(
            match_matrices, score_bounds, score_bounds[::-1]
        )
    )
    best = seed
    for left_len, left_source_len, left_edits in left.T.tolist():
        max_lengths = (
            seed.end
            - seed.start
            + np.maximum(left_len + right[0], left_source_len + right[1])
        )
        candidates = right[
            :, (max_lengths - left_edits - right[2]) / max_lengths >= min_identity
        ]
        if candidates.size:
            right_len, right_source_len, right_edits = candidates[
                :, candidates[0].argmax()
            ].tolist()
            if left_len + seed.end - seed.start + right_len > best.end - best.start:
                source_span = (
                    seed.source_start - left_source_len,
                    seed.source_end + right_source_len,
                )
                best = Match(
                    seed.start - left_len,
                    seed.end + right_len,
                    *source_span,
                    left_edits + right_edits,
                )
    return best


def _prefix_edit_distances(is_match: np.ndarray) -> np.ndarray:
    """Return the query length, source length and edit distance of each candidate prefix pair.

    ``is_match`` is the pairwise word equality matrix. Candidates are empty or end in two matching
    words. Only the longest is kept for each combination of diagonal and edit distance.
    """
    query_lens, source_lens = (
        np.append(0, pos + 2)
        for pos in np.nonzero(is_match[1:, 1:] & is_match[:-1, :-1])
    )
    col_indices = np.arange(source_lens.max() + 1)
    distances = np.add.outer(np.arange(query_lens.max() + 1), col_indices)
    for prev_row, row, row_matches in zip(
        distances, distances[1:], is_match[:, : source_lens.max()]
    ):
        row[1:] = np.minimum(prev_row[:-1] + ~row_matches, prev_row[1:] + 1)
        row[:] = np.minimum.accumulate(row - col_indices) + col_indices
    candidates = np.array(
        [query_lens, source_lens, distances[query_lens, source_lens]]
    )[:, ::-1]
    dedup_keys = (candidates[0] - candidates[1] << 32) + candidates[2]
    return candidates[:, np.unique(dedup_keys, return_index=True)[1]]


def _merge_on_diagonals(anchors: Iterable[Match]) -> list[Match]:
    merged: list[list[int]] = []
    for diag, start, end in sorted(
        (a.source_start - a.start, a.start, a.end) for a in anchors
    ):
        if merged and merged[-1][0] == diag and merged[-1][2] >= start:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([diag, start, end])
    return [Match(start, end, start + diag, end + diag) for diag, start, end in merged]


def _join_matches(first: Match, second: Match) -> Match:
    gap = max(second.start - first.end, second.source_start - first.source_end)
    edits = first.edits + gap + second.edits
    return Match(first.start, second.end, first.source_start, second.source_end, edits)


# X-drop threshold: stop extending once the score falls this many edit penalties below the best.
_X_DROP = 4


def _extend_alignment(
    query: Sequence[int], source: Sequence[int], penalty: float
) -> Match:
    """Return the best prefix alignment, where each word scores 1 and each edit costs ``penalty``.

    ``wavefront`` maps each diagonal to its furthest position in ``query`` at the current edit count.
    """
    best, best_score = (0, 0, 0), 0.0
    wavefront, edits, cost = {0: 0}, 0, 0.0
    while wavefront and cost < float("inf"):
        candidates = []
        for diag, pos in wavefront.items():
            limit = min(len(query), len(source) - diag)
            while pos < limit and query[pos] == source[pos + diag]:
                pos += 1
            if pos <= limit:
                candidates.append((score := pos + diag / 2 - cost, diag, pos))
                if score > best_score:
                    best, best_score = (pos, diag, edits), score

        wavefront = {}
        edits = edits + 1
        cost = cost + penalty
        prune_threshold = best_score - (_X_DROP - 1) * penalty
        for score, diag, pos in candidates:
            if score > prune_threshold:
                for next_diag, start in (
                    (diag - 1, pos + 1),
                    (diag, pos + 1),
                    (diag + 1, pos),
                ):
                    if start >= wavefront.get(next_diag, 0):
                        wavefront[next_diag] = start
    pos, diag, edits = best
    return Match(0, pos, 0, pos + diag, edits)

"""Configuration for duplicate passage detection and the seed thresholds derived from it."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds that define a duplicate passage.

    A passage has at least ``min_words`` words and an edit rate of at most ``1 - min_identity``.
    Words are runs of non-whitespace characters with A-Z lowercased. A passage must start and end
    with two unedited words, so that unrelated text cannot pad a shorter duplicate. ``gap_cost`` is
    the chaining penalty for each word skipped in either text.

    A seed with more than ``few_holders`` occurrences is a frequent seed. If frequent seeds cover at
    least the fraction ``min_stock`` of a passage, its first occurrence is tried before all others.
    These two settings only affect the search strategy; they never exclude a source.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.05
    few_holders: int = 8
    min_stock: float = 0.7

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the number of consecutive unedited words guaranteed in every passage."""
        return min(
            math.ceil(matches / (edits + 1)) for matches, edits in self._worst_cases()
        )

    @cached_property
    def min_anchored(self) -> int:
        """Minimum number of words covered by seeds in any passage."""
        return min(
            matches - edits * (self.seed_words - 1)
            for matches, edits in self._worst_cases()
        )

    @cached_property
    def min_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source."""
        return self.min_anchored - self.seed_words + 1

    @cached_property
    def twin_share(self) -> float:
        """Minimum rate of shared bigrams per passage word, given that each edit breaks two."""
        return 2 * self.min_identity - 1

    @cached_property
    def min_twins(self) -> int:
        """Minimum number of bigrams a passage shares with its source."""
        return math.ceil(round(self.min_words * self.twin_share, 9)) - 1

    @cached_property
    def span(self) -> int:
        """Maximum number of words that a minimum-length passage can align to."""
        return math.ceil(self.min_words / self.min_identity)

    @cached_property
    def reach(self) -> int:
        """Length at or above which a passage can be split into two parts of ``min_words`` words."""
        return math.ceil(2 * self.min_words / self.min_identity)

    def _worst_cases(self) -> Iterator[tuple[int, int]]:
        """Yield the minimum matching words and maximum edits for each passage length."""
        for length in range(self.min_words, self.reach + 1):
            matches = math.ceil(round(length * self.min_identity, 9))
            yield matches, length - matches

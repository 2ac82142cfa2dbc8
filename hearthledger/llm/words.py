"""Word tokenization shared by Spark expressions and batches of UTF-8 texts."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from hearthledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from hearthledger.llm.hashing import substring_hashes

# Each pattern treats all non-ASCII characters the same, so it can also be applied byte by byte.
NON_BLANK = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # Assumes lowercased text
LINE = r"[^\x0A]+"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_words(text: Column | str, pattern: str) -> Column:
    """Apply ``lower_ascii`` and extract the words matching ``pattern``."""
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


@dataclass(frozen=True)
class Words:
    """The words of a batch, indexed consecutively, as byte ranges of the concatenated texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray  # Text i contains the words in [offsets[i], offsets[i + 1])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return substring_hashes(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array, pattern: str, lower: bool = False) -> Words:
    """Tokenize non-null binary ``texts`` using one of this module's patterns."""
    text_bytes = texts.to_pylist()
    data = b"\n".join([b"", *text_bytes, b""])
    if lower:
        data = data.lower()
    word_bytes = set(b"".join(re.findall(pattern.encode(), bytes(range(256)))))
    in_word = np.frombuffer(
        data.translate(bytes(byte in word_bytes for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = lengths_to_offsets([len(text) + 1 for text in text_bytes]) + 1
    return Words(data, starts, ends, text_starts, np.searchsorted(starts, text_starts))

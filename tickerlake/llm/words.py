"""Texts of an Arrow batch as word codes: every distinct word once, and a code for each occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of bounded text size; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            limit = (ends[start - 1] if start else 0) + size
            end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the Python worker stays for other tasks


class Words:
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``, as positions in ``distinct``."""

    def __init__(self, texts: pa.Array, lower: str = "ascii", between: str | None = None):
        texts = pc.fill_null(texts, "")
        texts = pc.ascii_lower(texts) if lower == "ascii" else pc.utf8_lower(texts)
        split = pc.split_pattern_regex(texts, between) if between else pc.ascii_split_whitespace(texts)
        words = split.flatten()
        real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(real)])
        offsets = split.offsets.to_numpy()
        self.offsets = ends[offsets - offsets[0]]
        encoded = words.filter(pa.array(real)).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.distinct: pa.StringArray = encoded.dictionary

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        from pandas.util import hash_array
        return hash_array(self.distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def char_grams(words: pa.StringArray, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Word number and bucket of every byte n-gram of words set between two marks, so that affixes differ from middles.

    Longer runs of the same byte than a word may have do not matter: words are taken whole.
    """
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in pc.cast(words, pa.binary()).to_pylist()), np.uint8)
    word = np.repeat(np.arange(len(words)), lengths + 2)
    found_words, found = [], []
    hashed = np.full(len(data), 1469598103, np.uint64)
    for n in range(1, max(sizes) + 1):
        if len(data) < n:
            break
        hashed = (hashed[:len(data) - n + 1] ^ data[n - 1:]) * np.uint64(0x100000001B3)
        if n in sizes:
            inside = word[:len(data) - n + 1] == word[n - 1:]
            found_words.append(word[:len(data) - n + 1][inside])
            found.append((mix(hashed[inside]) % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(found_words or [np.empty(0, int)]), np.concatenate(found or [np.empty(0, int)])

"""Benchmark passages in documents, found through an embedding of edit distance into Hamming distance.

A random walk copies a word sequence step by step: it writes the current word, and
a random function of step and word tells whether to move on.  Two sequences a few
edits apart soon walk in step again, so their copies differ in few places.  A few
sampled places then agree with good probability, and several samples over two
walks bring the chance that one agrees to the target recall.

Walks start at every word of every document, and at every word of an item that
leaves room for them.  An agreement gives an item and where it would begin; that
item-sized window is verified by its exact edit distance in words, with free ends.
One edit is allowed per ``WORDS_PER_EDIT`` words of the item.

Items of fewer than ``WALKED`` words are too short for walks to reach the target
recall.  They are cut into one run of words more than edits are allowed, so that
every match holds at least one run unedited, and all matches are found.

Words are runs of letters and digits, lower-cased.  Null and empty texts and items
have no words and no match.  Repeated items and repeated rows report each.  Items
of fewer than ``SHORT`` words must occur exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import blocks, mix

WORDS_PER_EDIT = 5
SHORT = 6
WALKED = 16
RECALL = 0.97
AGREEMENT = 0.8  # share of places at which copies of matching sequences agree
STEPS = 12
PLACES = 4  # sampled places per key, one from each quarter of the steps
NEAR = 9  # places, of all steps, at which two copies must agree after a sample has
WALKS = 2
SAMPLES = ceil(log(1 - RECALL) / log(1 - AGREEMENT ** PLACES) / WALKS)
ITEMS_AT_ONCE = 5000
PAIRS_AT_ONCE = 50_000
FOUND = "doc_id long, item_id long, start_word long, edits int, item_words int"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts end to end, and where each text starts."""
    words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+")
    flat = words.flatten()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    offsets = words.offsets.to_numpy()
    coded = flat.filter(pa.array(real)).dictionary_encode()
    hashed = mix(hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False))
    return hashed[coded.indices.to_numpy()], np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]


def _add(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(32))


def _places() -> list[list[list[int]]]:
    random, quarter = np.random.default_rng(11), STEPS // PLACES
    return [[[int(random.integers(q * quarter, (q + 1) * quarter)) for q in range(PLACES)] for _ in range(SAMPLES)] for _ in range(WALKS)]


def sample_keys(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For every sample: the key of the walk from each word, the last word it read, and the whole copy."""
    padded = np.concatenate([words, np.zeros(STEPS, np.uint64)])
    for walk, samples in enumerate(_places()):
        # Every second step moves on in any case, so that no frequent word holds a walk up.
        moves = mix(padded ^ np.uint64(0xA5A5A5A5 + walk)) | np.uint64(0xAAAAAAAAAAAAAAAA)
        at, written, reached = np.arange(len(words), dtype=np.int32), [], []
        for step in range(STEPS):
            written.append(padded[at])
            reached.append(at)
            at = at + ((moves[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int32)
        for number, places in enumerate(samples):
            key = np.full(len(words), walk * SAMPLES + number + 1, np.uint64)
            for place in places:
                key = _add(key, written[place])
            yield key, reached[places[-1]], written


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """The key of every run of ``size`` words."""
    key = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for j in range(size):
        key = _add(key, words[j:j + len(key)])
    return key


def allowed_edits(words: int) -> int:
    return words // WORDS_PER_EDIT if words >= SHORT else 0


def edit_distance(item: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Least number of word edits that turn the item into some part of the window, for one pair or row by row."""
    steps = np.arange(window.shape[-1] + 1)
    row = np.zeros((*window.shape[:-1], len(steps)), np.int64)
    for k in range(item.shape[-1]):
        best = np.minimum(row[..., 1:] + 1, row[..., :-1] + (window != item[..., k, None]))
        row = np.minimum.accumulate(np.concatenate([np.full_like(row[..., :1], k + 1), best], axis=-1) - steps, axis=-1) + steps
    return row.min(axis=-1)


class Index:
    """Looks up equal keys."""

    def __init__(self, keys: list[np.ndarray]):
        joined = np.concatenate(keys or [np.empty(0, np.uint64)])
        self.order = np.argsort(joined, kind="stable")
        self.keys = joined[self.order]
        self.bits = np.uint64(64 - max(16, (32 * len(joined)).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.bits)), bool)  # rules most keys out before the exact look-up
        self.seen[self.keys >> self.bits] = True

    def pairs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the given keys and in the indexed ones, for all pairs of equal keys."""
        at = np.nonzero(self.seen[keys >> self.bits])[0]
        first, end = np.searchsorted(self.keys, keys[at], "left"), np.searchsorted(self.keys, keys[at], "right")
        many = end - first
        entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(at, many), self.order[entry]


class Items:
    """Benchmark items with an index of their walks' keys, and one of the runs of short items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.all_words, self.starts = word_hashes(pa.array(texts, pa.string()))
        self.ids = ids
        self.words = [self.all_words[a:b] for a, b in zip(self.starts, self.starts[1:])]
        keys, places, copies, run_places = [], [], [], []
        runs: dict[int, list[np.ndarray]] = {}
        for k, item in enumerate(self.words):
            if len(item) >= WALKED:
                for key, last, copy in sample_keys(item):
                    inside = np.nonzero(last < len(item))[0]
                    keys.append(key[inside])
                    copies.append(np.stack(copy, axis=1)[inside])
                    places.append(np.stack([np.full(len(inside), k), inside], axis=1))
            elif len(item):
                count = allowed_edits(len(item)) + 1
                bounds = [len(item) * i // count for i in range(count + 1)]
                for a, b in zip(bounds, bounds[1:]):
                    runs.setdefault(b - a, []).append((k, a))
        self.walks = Index(keys)
        self.places = np.concatenate(places or [np.empty((0, 2), int)])
        self.copies = np.concatenate(copies or [np.empty((0, STEPS), np.uint64)])
        self.runs = {}
        for size, found in runs.items():
            found = np.array(found)
            self.runs[size] = Index([np.concatenate([run_keys(self.words[k][a:a + size], size) for k, a in found])]), found

    def _candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct ``(item, first word, text)`` at which a walk agrees that begins or ends in the text."""
        found = [np.empty((0, 3), np.int64)]
        for key, last, copy in sample_keys(words) if len(self.places) else ():
            at, entry = self.walks.pairs(key)
            near = sum(self.copies[entry, step] == written[at] for step, written in enumerate(copy)) >= NEAR
            item, offset = self.places[entry[near]].T
            at = at[near]
            for word in (at, np.minimum(last[at], len(words) - 1)):
                found.append(np.stack([item, at - offset, np.searchsorted(starts, word, "right") - 1], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def _short_matches(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``(text, item, first word, edits)`` of each text's best match with each short item."""
        found = [np.empty((0, 5), np.int64)]
        for size, (index, places) in self.runs.items():
            at, entry = index.pairs(run_keys(words, size))
            items, offset = places[entry].T
            texts, lengths = np.searchsorted(starts, at, "right") - 1, np.diff(self.starts)[items]
            for length in np.unique(lengths):
                allowed, pairs = allowed_edits(length), np.nonzero(lengths == length)[0]
                for part in np.split(pairs, range(PAIRS_AT_ONCE, len(pairs), PAIRS_AT_ONCE)):
                    text, begin = texts[part], at[part] - offset[part]
                    item = self.all_words[self.starts[items[part], None] + np.arange(length)]
                    place = begin[:, None] + np.arange(-allowed, length + allowed)
                    inside = (place >= starts[text, None]) & (place < starts[text + 1, None])
                    window = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(0))
                    shared = sum((window == item[:, j, None]).any(axis=1).astype(int) for j in range(length))
                    likely = np.nonzero(shared >= length - allowed)[0]
                    edits = edit_distance(item[likely], window[likely])
                    moved = (item[likely] != window[likely, allowed:allowed + length]).sum(axis=1)
                    rows = np.stack([text[likely], items[part][likely], edits, moved, begin[likely]], axis=1)
                    found.append(rows[edits <= allowed])
        joined = np.concatenate(found)
        joined = joined[np.lexsort(joined.T[::-1])]
        best = np.unique(joined[:, :2], axis=0, return_index=True)[1]
        text, item, edits, _, begin = joined[best].T
        return np.stack([text, item, np.maximum(begin, starts[text]), edits], axis=1)

    def find(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item, first word in the text, edits, item's words)`` of each text's best match with each item."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for k, begin, text in self._candidates(words, starts).tolist():
            item = self.words[k]
            allowed = allowed_edits(len(item))
            known = best.get((text, k))
            if known and (known[0] == 0 or abs(known[1] - begin) <= allowed):
                continue
            a, b = max(starts[text], begin - allowed), min(starts[text + 1], begin + len(item) + allowed)
            window = words[a:b]
            if np.isin(item, window).sum() < len(item) - allowed:
                continue
            edits = int(edit_distance(item, window))
            if edits <= allowed and (known is None or edits < known[0]):
                best[text, k] = edits, max(begin, starts[text])
        for text, k, begin, edits in self._short_matches(words, starts).tolist():
            best[text, k] = edits, begin
        for (text, k), (edits, begin) in sorted(best.items()):
            yield int(text), int(k), int(begin - starts[text]), edits, len(self.words[k])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, edits, item_words`` for each document and item it holds.

    The items are a stated query set; they are sent to the tasks in blocks of
    ``ITEMS_AT_ONCE``, with one pass over the documents for each block.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator()
    found, block = None, []

    def search(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in blocks(batches, size=1_000_000):
                ids = part["doc_id"].to_pylist()
                hits = [(ids[t], shared.value.ids[k], *rest) for t, k, *rest in shared.value.find(*word_hashes(part["text"]))]
                if hits:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits), kinds)],
                                                     ["doc_id", "item_id", "start_word", "edits", "item_words"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)

    for row in rows:
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            part, block = search(Items(*map(list, zip(*block)))), []
            found = part if found is None else found.unionByName(part)
    if block or found is None:
        part = search(Items(*(map(list, zip(*block)) if block else ([], []))))
        found = part if found is None else found.unionByName(part)
    return found

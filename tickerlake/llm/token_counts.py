"""Token counts that follow edits without encoding a document again.

A document keeps a segment tree over its pieces (the parts its split pattern
cuts, each encoded on its own).  A leaf holds a piece's characters and tokens,
an inner node the sums below it, and the root the document's count.  An edit
finds its leaves by the character sums, splits and encodes only the touched
region and the pieces beside it, and updates the sums above.  Splitting resumes
two characters before the edit, as far as the pattern looks ahead, and stops
where a new boundary meets an old one.

A null text counts as empty, null edits as none.  Edits of one document must not
overlap; they give positions in the original text, in code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.byte_pairs import SPLIT, Vocabulary, vocabulary_of
from tickerlake.llm.spans import match_spans
from tickerlake.llm.words import blocks

BLOCK_BYTES = 1_000_000  # of text whose pieces and trees a task holds at once


class CountTree:
    """A text's pieces in a segment tree of character and token counts; ``pieces`` if the vocabulary has just cut the text."""

    def __init__(self, text: str, vocabulary: Vocabulary, pieces: list[str] | None = None):
        self.text, self.vocabulary = text, vocabulary
        if pieces is None:
            (pieces,) = vocabulary.cut([text])
        self.leaves = 1 << max(0, len(pieces) - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves:self.leaves + len(pieces), 0] = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.sums[self.leaves:self.leaves + len(pieces), 1] = np.fromiter(
            map(len, map(vocabulary.pieces.__getitem__, pieces)), np.int64, len(pieces))
        size = self.leaves
        while size > 1:
            self.sums[size // 2:size] = self.sums[size:2 * size:2] + self.sums[size + 1:2 * size:2]
            size //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts; the last leaf for the end of the text."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            left = int(self.sums[node, 0])
            if at >= start + left and self.sums[node + 1, 0]:
                node, start = node + 1, start + left
        return node - self.leaves, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        node, change = leaf + self.leaves, np.array([chars, tokens]) - self.sums[leaf + self.leaves]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace ``text[start:end]`` and count only what changes."""
        shift = len(new) - (end - start)
        text = self.text[:start] + new + self.text[end:]
        first, begin = self.find(max(0, start - 2))
        if begin:
            first, begin = self.find(begin - 1)
        leaf, old_end = first, begin + int(self.sums[first + self.leaves, 0])
        tokens, at = 0, begin
        for match in SPLIT.finditer(text, begin):
            tokens, at = tokens + len(self.vocabulary.encode(match[0])), match.end()
            while old_end < at - shift and leaf + 1 < self.leaves:
                leaf += 1
                old_end += int(self.sums[leaf + self.leaves, 0])
            if old_end == at - shift and old_end >= end:
                break
        else:
            leaf = self.leaves - 1
        for k in range(first + 1, leaf + 1):
            if self.sums[k + self.leaves].any():
                self._set(k, 0, 0)
        self._set(first, at - begin, tokens)
        self.text = text


def number_edits(text: Column) -> Column:
    """Edits that replace long digit runs, such as card and account numbers, by ``<number>``."""
    return F.transform(match_spans(F.coalesce(text, F.lit("")), r"[0-9]{12,}"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit("<number>").alias("new")))


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, n_edits, n_tokens_edited`` for documents ``(doc_id, text, edits)``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one file's content, whatever the size of the corpus

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        for batch in blocks(batches, size=BLOCK_BYTES):
            texts, rows = batch["text"].fill_null("").to_pylist(), []
            # New pieces of many texts are encoded together.  All trees come before the first edit, which may put new pieces in their place.
            trees = [CountTree(text, vocabulary, pieces) for text, pieces in zip(texts, vocabulary.cut(texts))]
            for tree, edits in zip(trees, batch["edits"].to_pylist()):
                before, edits = tree.tokens, edits or []
                for edit in sorted(edits, key=lambda e: -e["start"]):  # from the end, so that positions stay right
                    tree.replace(edit["start"], edit["end"], edit["new"])
                rows.append((before, len(edits), tree.tokens))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)],
                                             ["doc_id", "n_tokens", "n_edits", "n_tokens_edited"])

    return docs.select(F.col("doc_id").cast("long"), "text", "edits").mapInArrow(
        count, "doc_id long, n_tokens long, n_edits long, n_tokens_edited long")

"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string is the only split into tokens in which every
two neighbours, encoded on their own, stay as they are.  So each prefix has
exactly one valid last token, and it depends on nothing behind the prefix.
Storing that token per prefix gives the encoding by walking back from the end,
makes appending bytes exact, and confines re-encoding after an edit to the bytes
near it.

Texts are first cut by a split pattern and each piece is encoded on its own.
A null text counts as empty and has no tokens.  Special tokens are never made.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# What a Python worker keeps for its next texts: pieces in use, prefix ends and pairs of tokens.
PIECES_KEPT = 150_000
ENDS_KEPT = 200_000
PAIRS_KEPT = 400_000


class _Sizes(dict):
    """By the last bytes of a prefix: the lengths of the tokens that may end it, the longest first."""

    REACH = 5

    def __init__(self, ids: dict[bytes, int]):
        super().__init__()
        self.ids = ids
        self.longer: dict[bytes, set[int]] = {}
        for token in ids:
            if len(token) > self.REACH:
                self.longer.setdefault(token[-self.REACH:], set()).add(len(token))

    def __missing__(self, end: bytes) -> tuple[int, ...]:
        sizes = {k for k in range(1, len(end) + 1) if end[-k:] in self.ids} | self.longer.get(end, set())
        if len(self) >= ENDS_KEPT:
            self.clear()
        self[end] = found = tuple(sorted(sizes, reverse=True))
        return found


class Vocabulary:
    """Tokens by rank, with the encodings of recent pieces."""

    def __init__(self, data: bytes):
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
        self.ids = {token: rank for rank, token in self.tokens.items()}
        self.longest = max(map(len, self.ids))
        self.sizes = _Sizes(self.ids)
        self.parts: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, data: bytes, least: int = 1) -> list[int]:
        """Plain BPE: join the neighbours of least rank until none can be joined or ``least`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ids):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def _parts(self, token: int) -> tuple[int, int]:
        """The two tokens whose joining makes a token last."""
        found = self.parts.get(token)
        if found is None:
            found = self.parts[token] = tuple(self.merge(self.tokens[token], 2))
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are the encoding of their bytes.

        Joins happen by rank, and of equal ranks the left one first.  Undoing them
        from the last one on shows every pair that met at the border; none may
        have been due before the join that took it apart.
        """
        pair, due, tokens = (left, right), len(self.ids), self.tokens
        known = self.pairs.get(pair)
        while known is None:
            if self.ids.get(tokens[left] + tokens[right], due) < due:
                known = False
            elif len(tokens[left]) == len(tokens[right]) == 1:
                known = True
            elif len(tokens[right]) == 1 or len(tokens[left]) > 1 and left > right:
                due, left = left, self._parts(left)[1]
            else:
                due, right = right + 1, self._parts(right)[0]
        if len(self.pairs) >= PAIRS_KEPT:
            self.pairs.clear()
        self.pairs[pair] = known
        return known

    def extend(self, data: bytes, last: list[int], to: int) -> None:
        """Append to ``last``, the last tokens of all shorter prefixes, those of the prefixes up to length ``to``."""
        ids, pairs, sizes = self.ids.get, self.pairs.get, self.sizes
        for end in range(len(last) + 1, to + 1):
            for size in sizes[data[end - 5 if end > 5 else 0:end]]:
                if size < end:
                    token = ids(data[end - size:end])
                    if token is not None:
                        before = last[end - size - 1]
                        apart = pairs((before, token))
                        if apart or apart is None and self.stay_apart(before, token):
                            break
                elif size == end and (token := ids(data[:end])) is not None:
                    break
            last.append(token)

    def _walk_back(self, data: bytes, last: list[int]) -> tuple[int, ...]:
        found, end, tokens = [], len(data), self.tokens
        while end:
            found.append(token := last[end - 1])
            end -= len(tokens[token])
        return tuple(found[::-1])

    def encode_pieces(self, pieces: set[str]) -> None:
        """Encode new pieces in byte order, each from the prefix it shares with the one before."""
        before, last = b"", []
        for data, piece in sorted((p.encode(), p) for p in pieces):
            whole = self.ids.get(data)
            if whole is not None:
                self.pieces[piece] = (whole,)
                continue
            shared = next((i for i, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
            del last[shared:]
            self.extend(data, last, len(data))
            self.pieces[piece], before = self._walk_back(data, last), data

    def encode(self, text: str) -> list[int]:
        """The tokens of a whole text."""
        return next(self.encode_all([text]))

    def cut(self, texts: list[str]) -> list[list[str]]:
        """The pieces of each text; ``pieces`` then has the tokens of all, the new ones encoded together.

        A full store becomes the older one, from which only pieces that occur again are taken over.
        """
        cut = list(map(SPLIT.findall, texts))
        if len(self.pieces) >= PIECES_KEPT:
            self.pieces, self.older = {}, self.pieces
        new = set().union(*cut).difference(self.pieces)
        known = {piece for piece in new if piece in self.older}  # looks up the new pieces only, however full the store is
        self.pieces.update((piece, self.older[piece]) for piece in known)
        self.encode_pieces(new - known)
        return cut

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """The tokens of each whole text."""
        for pieces in self.cut(texts):
            yield list(chain.from_iterable(map(self.pieces.__getitem__, pieces)))

    def rest(self) -> None:
        """Give back the memory of known pieces between tasks, since other jobs run in the same Python worker."""
        self.pieces, self.older = {}, {}
        pa.default_memory_pool().release_unused()

    def decode(self, tokens: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, tokens))


class PrefixTokens:
    """One piece's bytes with the last token of each prefix; can be appended to and edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.vocabulary.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``; prefixes are redone until a token's length of them in a row is as before."""
        after, reach = self.last[end:], self.vocabulary.longest
        self.data, self.last = self.data[:start] + new + self.data[end:], self.last[:start]
        same, offset = 0, start + len(new)
        while len(self.last) < len(self.data):
            at = len(self.last) - offset
            if same >= reach:
                self.last += after[at:]
                break
            self.vocabulary.extend(self.data, self.last, len(self.last) + 1)
            same = same + 1 if at >= 0 and self.last[-1] == after[at] else 0

    def tokens(self) -> list[int]:
        return list(self.vocabulary._walk_back(self.data, self.last))


@lru_cache(maxsize=2)
def vocabulary_of(data: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content; a Python worker builds it once and keeps it across tasks."""
    return Vocabulary(data)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``tokens array<int>`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one file's content, whatever the size of the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = part["text"].fill_null("").to_pylist()
                rows = [np.array(tokens, np.int32) for tokens in vocabulary.encode_all(texts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(rows)], ["doc_id", "tokens"])
        vocabulary.rest()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds the decoded bytes as ``decoded`` to ``doc_id, tokens``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                decoded = [vocabulary.decode(t.values.to_numpy().tolist()) for t in part["tokens"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["tokens"], pa.array(decoded, pa.binary())],
                                                 ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, decoded binary")

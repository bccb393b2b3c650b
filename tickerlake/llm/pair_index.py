"""Byte-pair encoding by an index of pair positions.

The words of many texts are encoded together.  An index maps each pair of
neighbouring tokens to all places where it stands; the pairs that occur are taken
in ascending order of rank, and each is joined at all its places at once.  A
join changes only the pairs at its two borders, so only their lists are updated.
This equals joining word by word, because a joined token only takes part in pairs
of higher rank than its own.

Texts are brought to Unicode's composed form and lower case.  White space parts
words and is dropped, the last token of each piece carries a word-end mark, and the
strings of special tokens become those tokens.  A null text counts as empty and has
no tokens.  Each row is encoded on its own: repeated rows and ids stay, and other
columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import blocks

BLOCK_BYTES = 4_000_000
# Words whose tokens a Python worker keeps for its next texts, in bytes with about 200 for each entry.
KEPT_BYTES = 40_000_000


def byte_names() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that are printable in Latin-1 stand for themselves, the others follow from code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass
class TokenLists:
    """``tokens[ends[i]:ends[i + 1]]`` is list ``i``."""

    tokens: np.ndarray
    ends: np.ndarray

    def take(self, numbers: np.ndarray) -> TokenLists:
        """The lists of these numbers, in this order."""
        sizes = np.diff(self.ends)[numbers]
        ends = np.append(0, np.cumsum(sizes))
        return TokenLists(self.tokens[np.repeat(self.ends[numbers] - ends[:-1], sizes) + np.arange(ends[-1])], ends)

    def followed_by(self, other: TokenLists) -> TokenLists:
        return TokenLists(np.concatenate([self.tokens, other.tokens]), np.append(self.ends, self.ends[-1] + other.ends[1:]))


class PairEncoder:
    """A vocabulary with word-end marks, its joins by rank, and the tokens of recent words."""

    def __init__(self, model: bytes):
        settings = json.loads(model)
        bpe, special = settings["model"], {t["content"]: t["id"] for t in settings["added_tokens"] if t["special"]}
        ids, mark = bpe["vocab"], bpe["end_of_word_suffix"]
        self.names = {number: name for name, number in (ids | special).items()}
        self.inner = np.array([ids[c] for c in byte_names()])
        self.final = np.array([ids[c + mark] for c in byte_names()])
        merges = [m.split(" ") if isinstance(m, str) else m for m in bpe["merges"]]
        self.pairs = [(ids[a], ids[b]) for a, b in merges]
        self.joined = [ids[a + b] for a, b in merges]
        # Two more numbers than tokens: one stands between pieces, one where a token was joined to the one before.
        self.border, self.gone, self.base = max(self.names) + 1, max(self.names) + 2, max(self.names) + 3
        codes = np.array([a * self.base + b for a, b in self.pairs])
        self.code_ranks = np.argsort(codes)
        self.codes = codes[self.code_ranks]
        self.special = special
        self.at_special = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self._forget()

    def _ranks_at(self, tokens: np.ndarray, starts: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The rank of the pair at each start; where no join exists, the number of joins."""
        codes = tokens[starts] * self.base + tokens[after[starts]]
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[found] == codes, self.code_ranks[found], len(self.pairs))

    def encode_pieces(self, pieces: list[str]) -> TokenLists:
        """The tokens of each piece; all pieces share one index of pairs."""
        data = [piece.encode() for piece in pieces]
        ends = np.cumsum([len(d) + 1 for d in data])
        tokens = self.inner[np.frombuffer(b"\0".join([*data, b""]), np.uint8)]
        tokens[ends - 2] = self.final[[d[-1] for d in data]]
        tokens[ends - 1] = self.border
        before, after = np.arange(-1, len(tokens) - 1), np.arange(1, len(tokens) + 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(starts: np.ndarray) -> None:
            """Add pairs to the lists of their ranks."""
            ranks = self._ranks_at(tokens, starts, after)
            order = np.argsort(ranks, kind="stable")
            ranks, starts = ranks[order], starts[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for start, end in pairwise(cuts):
                rank = int(ranks[start])
                if rank < len(self.pairs):
                    if rank not in places:
                        places[rank] = []
                        heappush(active, rank)
                    places[rank].append(starts[start:end])

        note(np.arange(len(tokens) - 1))
        while active:
            rank = heappop(active)
            (left, right), new = self.pairs[rank], self.joined[rank]
            at = np.concatenate(places.pop(rank))
            at = at[(tokens[at] == left) & (tokens[after[at]] == right)]  # the others lost a token to an earlier join
            if left == right:  # in a run of equal tokens, every second pair is joined, from the left on
                at.sort()
                number = np.arange(len(at))
                first = np.concatenate([[True], at[1:] != after[at[:-1]]])[:len(at)]
                at = at[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]
            if not len(at):
                continue
            taken = after[at]
            beyond = after[taken]
            tokens[at], tokens[taken] = new, self.gone
            after[at], before[beyond] = beyond, at
            ahead = before[at]
            note(np.concatenate([ahead[(ahead >= 0) & (tokens[ahead] != new)], at]))
        left_over = tokens < self.border
        return TokenLists(tokens[left_over].astype(np.int32), np.append(0, np.cumsum(left_over)[ends - 1]))

    def _words(self, text: str) -> list[str]:
        # Lower case goes letter by letter, so a sigma at the end of a word is like any other.
        text = normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also parts words at four control characters that are not white space in Unicode.
        return regex.findall(r"\S+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def words_of(self, text: str) -> list[str]:
        if self.at_special is None or "<" not in text:
            return self._words(text)
        return list(chain.from_iterable([part] if part in self.special else self._words(part)
                                        for part in self.at_special.split(text)))

    def _forget(self) -> None:
        """Keep the special tokens only."""
        self.words = {name: number for number, name in enumerate(self.special)}
        self.known = TokenLists(np.array(list(self.special.values()), np.int32), np.arange(len(self.special) + 1))
        self.kept = 0

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their tokens."""
        parts = [self.split.findall(word) for word in words]
        numbers: dict[str, int] = {}
        pieces = np.array([numbers.setdefault(piece, len(numbers)) for piece in chain.from_iterable(parts)], np.int64)
        if numbers:
            of_pieces = self.encode_pieces(list(numbers)).take(pieces)
            of_words = TokenLists(of_pieces.tokens, of_pieces.ends[np.cumsum([0, *map(len, parts)])])
        else:
            of_words = TokenLists(np.empty(0, np.int32), np.zeros(len(words) + 1, np.int64))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.known = self.known.followed_by(of_words)
        self.kept += sum(map(len, words)) * 4 + 200 * len(words)

    def encode(self, texts: list[str]) -> TokenLists:
        """The tokens of each whole text."""
        if self.kept > KEPT_BYTES:
            self._forget()
        words = [self.words_of(text) for text in texts]
        new = list(set().union(*words).difference(self.words))
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64)
        found = self.known.take(numbers)
        return TokenLists(found.tokens, found.ends[np.cumsum([0, *map(len, words)])])

    def decode(self, tokens: list[int]) -> str:
        """The names of the tokens, parted by spaces: this vocabulary has no way back to the text's own spacing."""
        return " ".join(map(self.names.__getitem__, tokens))


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PairEncoder:
    """The encoder of a tokenizer file's content; a Python worker builds it once and keeps it across tasks."""
    return PairEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """A tokenizer file's content; by default the 49k vocabulary with word ends in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``tokens array<int>`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one file's content, whatever the size of the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for part in blocks(batches, size=BLOCK_BYTES):
            found = encoder.encode(part["text"].fill_null("").to_pylist())
            tokens = pa.ListArray.from_arrays(pa.array(found.ends.astype(np.int32)), pa.array(found.tokens))
            yield pa.RecordBatch.from_arrays([part["doc_id"], tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds the tokens' text as ``decoded`` to ``doc_id, tokens``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                decoded = pa.array([encoder.decode(t.values.to_numpy().tolist()) for t in part["tokens"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["tokens"], decoded], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, decoded string")

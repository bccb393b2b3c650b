"""Aligning the tokens of two tokenizers by products of sparse incidence matrices.

A token covers bytes of its text.  With one row for each token and one column for
each byte, tokens A and B of one text give two incidence matrices, and the
product of A with B transposed has an entry wherever an A token and a B token share
bytes: an overlap link.  The offsets where tokens of both end cut the text into
groups, and the same product over group columns links all tokens of a group.
Products are formed row by row (Gustavson's method): a row of the product is the sum
of those rows of the right matrix that the left row names.

A corpus holds each pair of token ids many times.  Documents are read in blocks, each
block lists its distinct pairs once, and only these lists are added up over the
corpus and sent back, so hot pairs never meet in one task row by row.

A null or empty text has no tokens, nor has one that either tokenizer does not give
back byte for byte.  Each row is aligned on its own, repeated ids included; other
columns are ignored.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.pair_index import byte_names
from tickerlake.llm.words import blocks

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16_000_000
SLICE_BYTES = 1_000_000
# Terms of a product that are worked out at a time.
TERMS = 2_000_000


@dataclass
class Incidence:
    """A sparse 0/1 matrix by rows: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def terms(self, right: Incidence) -> np.ndarray:
        """For each entry of this matrix, the entries of the right one's row that it adds."""
        return np.diff(right.starts)[self.columns]

    def times(self, right: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, column and value of the product's entries, some rows at a time."""
        terms = self.terms(right)
        ends = np.append(0, np.cumsum(terms))[self.starts]
        first = 0
        while first < len(self.starts) - 1:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + TERMS, "right")) - 1)
            part = slice(self.starts[first], self.starts[last])
            sizes, named = terms[part], right.starts[self.columns[part]]
            rows = np.repeat(np.repeat(np.arange(first, last), np.diff(self.starts[first:last + 1])), sizes)
            columns = right.columns[np.repeat(named - np.cumsum(sizes) + sizes, sizes) + np.arange(len(rows))]
            keys = rows * right.width + columns
            if (np.diff(keys) < 0).any():
                keys.sort()
            at = np.flatnonzero(np.diff(keys, prepend=-1))
            yield keys[at] // right.width, keys[at] % right.width, np.diff(at, append=len(keys))
            first = last


def covering(ends: np.ndarray) -> Incidence:
    """Tokens by bytes, for tokens that follow each other and end at these offsets."""
    size = int(ends[-1]) if len(ends) else 0
    return Incidence(np.append(0, ends), np.arange(size), size)


def grouped(ends: np.ndarray, cuts: np.ndarray) -> Incidence:
    """Tokens by groups, for groups that end at ``cuts``."""
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts))


class Tokenizer:
    """Token ids of texts, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode_all, self.tokens = encode, pa.array(tokens, pa.binary())
        self.sizes = np.array(list(map(len, tokens)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text with a space before it; none where they do not give back its bytes."""
        rows = [np.array(ids, np.int64) for ids in self.encode_all(texts)]
        joined = self.tokens.take(pa.array(np.concatenate([np.empty(0, np.int64), *rows])))
        data = joined.buffers()[2].to_pybytes() if len(joined) else b""
        ends = np.cumsum([0, *(int(self.sizes[ids].sum()) for ids in rows)])
        return [ids if data[start:end] == b" " + text.encode() else ids[:0]
                for ids, text, start, end in zip(rows, texts, ends, ends[1:])]


def byte_level(model: bytes) -> Tokenizer:
    """The tokenizer of a byte-level vocabulary file; special tokens' strings are ordinary text."""
    values = {name: byte for byte, name in enumerate(byte_names())}
    ranks = {bytes(map(values.__getitem__, token)): rank for token, rank in json.loads(model)["model"]["vocab"].items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts], sorted(ranks, key=ranks.get))


def piece_level(model: bytes) -> Tokenizer:
    """The tokenizer of a sentence-piece model, which puts a space before each text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def data(number: int) -> bytes:
        piece = processor.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if processor.is_byte(number) else piece.replace("\u2581", " ").encode()

    return Tokenizer(lambda texts: processor.encode(texts, num_threads=1), list(map(data, range(processor.get_piece_size()))))


class Alignment:
    """The tokens A and B of some texts, set one behind the other, with their groups and links."""

    def __init__(self, a: Tokenizer, b: Tokenizer, texts: list[str]):
        rows = [(x, y) if len(x) and len(y) else (x[:0], y[:0]) for x, y in zip(a.encode(texts), b.encode(texts))]
        none = np.empty(0, np.int64)
        self.a, self.b = (np.concatenate([none, *side]) for side in (zip(*rows) if rows else ((), ())))
        self.of_a, self.of_b = (np.cumsum([0, *map(len, side)]) for side in (zip(*rows) if rows else ((), ())))
        self.a_ends, self.b_ends = np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b])
        self.cuts = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.a_groups, self.b_groups = grouped(self.a_ends, self.cuts), grouped(self.b_ends, self.cuts)
        text_ends = np.append(0, self.a_ends)[self.of_a]
        self.of_groups = np.searchsorted(self.cuts, text_ends, "right")
        self.of_groups[text_ends == 0] = 0

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A token, B token and shared bytes of every overlap link."""
        return covering(self.a_ends).times(covering(self.b_ends).transposed())

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A token, B token and 1 for every link of two tokens in one group."""
        return self.a_groups.times(self.b_groups.transposed())

    def shared_group_counts(self) -> np.ndarray:
        """How many links ``shared_groups`` has for each text."""
        terms = self.a_groups.terms(self.b_groups.transposed())
        return np.diff(np.append(0, np.cumsum(terms))[self.of_a])

    def group_texts(self, names: pa.StringArray) -> pa.StringArray:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` has every id four times, with ``,`` ``|`` ``;`` and nothing."""
        if not len(self.a):
            return pa.array([""] * (len(self.of_a) - 1), pa.string())
        a, b = self.a_groups.columns, self.b_groups.columns
        ids = np.empty(len(a) + len(b), np.int64)
        last_b = np.where(np.diff(b, append=-1) != 0, 2, 0)
        last_b[self.of_b[1:][np.diff(self.of_b) > 0] - 1] = 3
        ids[np.arange(len(a)) + np.searchsorted(b, a)] = 4 * self.a + (np.diff(a, append=-1) != 0)
        ids[np.arange(len(b)) + np.searchsorted(a, b, "right")] = 4 * self.b + last_b
        parts = names.take(pa.array(ids))
        ends = np.frombuffer(parts.buffers()[1], np.int32)[self.of_a + self.of_b]
        return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), parts.buffers()[2])


def id_names(most: int) -> pa.StringArray:
    return pa.array([f"{number}{mark}" for number in range(most) for mark in (",", "|", ";", "")], pa.string())


def pack(codes: np.ndarray) -> bytes:
    """Small numbers in few bytes: all lowest bytes first, then the higher ones, compressed."""
    return zlib.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


@lru_cache(maxsize=1)
def _tokenizers(a_model: bytes, b_model: bytes) -> tuple[Tokenizer, Tokenizer, pa.StringArray]:
    """Built once by each Python worker and kept across tasks."""
    a, b = byte_level(a_model), piece_level(b_model)
    return a, b, id_names(max(len(a.tokens), len(b.tokens)))


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """The contents of the byte-level and the sentence-piece vocabulary in a folder, by default ``TOKENIZER_DIR``."""
    paths = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return tuple(Path(path).read_bytes() for path in paths)


ALIGNED = ("block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string, "
           "links binary, pairs array<long>, times array<long>")


def align_documents(docs: DataFrame, models: tuple[bytes, bytes]) -> DataFrame:
    """Tokens, groups and overlap links of every whole text, in blocks.

    ``links`` packs the number of each link's id pair in the block's own list.  That list
    is a row of its own without ``doc_id``: ``pairs`` (A id * 2^32 + B id) and ``times``.
    Read the result from a written table only, since a block's name is new on every run.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # two files' contents, whatever the size of the corpus
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    schema = pa.schema([(n, pa.binary() if n == "links" else pa.list_(pa.int64()) if n in ("pairs", "times") else
                         pa.string() if n in ("block", "groups") else pa.int64()) for n in names])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, numbers = _tokenizers(*shared.value)
        block, size, codes, times = uuid.uuid4().hex, 0, {}, np.zeros(0, np.int64)

        def listed() -> pa.RecordBatch:
            row = {"block": block, "pairs": list(codes), "times": times.tolist()}
            return pa.RecordBatch.from_pylist([row], schema)

        for part in blocks(batches, size=SLICE_BYTES):
            texts = part["text"].fill_null("")
            found = Alignment(a, b, texts.to_pylist())
            links = [(i, (found.a[i] << 32) + found.b[k]) for i, k, _ in found.overlaps()]
            owner, ids = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*links) if links else ((), ())))
            places, distinct = pd.factorize(ids)
            own = np.array([codes.setdefault(pair, len(codes)) for pair in distinct.tolist()], np.int64)
            times = np.append(times, np.zeros(len(codes) - len(times), np.int64))
            times[own] += np.bincount(places, minlength=len(own))
            places, ends = own[places], np.searchsorted(owner, found.of_a)
            columns = {
                "block": pa.array([block] * len(part)), "doc_id": part["doc_id"],
                "n_a": np.diff(found.of_a), "n_b": np.diff(found.of_b), "n_groups": np.diff(found.of_groups),
                "n_links": np.diff(ends), "n_shared": found.shared_group_counts(), "groups": found.group_texts(numbers),
                "links": pa.array([pack(places[i:k]) for i, k in zip(ends, ends[1:])], pa.binary()),
                "pairs": pa.nulls(len(part), schema.field("pairs").type), "times": pa.nulls(len(part), schema.field("times").type)}
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns.values()],
                                             schema=schema)
            size += texts.nbytes
            if size > BLOCK_BYTES:
                yield listed()
                block, size, codes, times = uuid.uuid4().hex, 0, {}, np.zeros(0, np.int64)
        if size:
            yield listed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links hold each id pair, and whether no pair of its B id has more."""
    counts = (aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count")))
    b = F.col("pair").bitwiseAND(2**32 - 1).alias("b")
    most = counts.groupBy(b).agg(F.max("count").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def link_totals(aligned: DataFrame, keep: list[str]) -> DataFrame:
    """For every document the columns ``keep``, ``n_best`` and ``count_sum``: its links whose pair is the best of its
    B id, and the sum of its links' pair counts.

    ``aligned`` is a written table of ``align_documents``.
    """
    listed = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    counted = listed.join(count_pairs(aligned), "pair").select(F.col("block").alias("owner"), "place", "count", "best")
    rows = aligned.where("doc_id is not null").select("block", "links", *keep)
    schema = StructType([rows.schema[name] for name in keep]).add("n_best", "long").add("count_sum", "long")

    def total(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        places = pairs["place"].to_numpy()
        counts[places], best[places] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        links = [unpack(data.as_py()) for data in docs["links"]]
        return (docs.select(keep).append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
                .append_column("count_sum", pa.array([int(counts[x].sum()) for x in links], pa.int64())))

    return rows.groupBy("block").cogroup(counted.groupBy("owner")).applyInArrow(total, schema)

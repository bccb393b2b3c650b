"""Exact deduplication of documents against an index of digests already seen.

Two texts are equal when they are identical after deleting spaces, tabs and line
breaks.  Of equal texts, the longest original stays, then the smallest
``doc_id``.

The index over earlier documents is a minimal perfect hash: every distinct
digest owns one slot, and the slot holds the full digest and the locator of the
document that stays for it.  A lookup hashes a digest to its slot and compares
all 32 bytes, so an unseen digest is never taken for a known one.  The index is
cut into shards of bounded size by the digest's leading bits.  New documents are
first reduced to one row per distinct digest, so a text repeated in a third of
all rows reaches its shard as one row.  Digests the index lacks form groups of
their own.

A null text counts as empty, and all empty texts are equal.  Rows that repeat a
``doc_id`` with equal text count as copies and stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import run_dir

SLOTS_PER_SHARD = 50_000
INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, doc_ids binary, points binary, copies binary"
BEST_SCHEMA = "digest binary, keep_id long, points long, copies long"


def digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, points)``: SHA-256 of the text without white space, and the original's code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.regexp_replace(text, "[ \\t-\\r]+", ""), 256)).alias("digest"),
                       F.char_length(text).cast("long").alias("points"))


def best_copies(keyed: DataFrame) -> DataFrame:
    """One row per digest: the document that stays, its length and the number of copies."""
    return (keyed.groupBy("digest")
            .agg(F.min(F.struct((-F.col("points")).alias("p"), "doc_id")).alias("best"), F.count("*").alias("copies"))
            .select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.p")).alias("points"), "copies"))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls in a level of the hash."""
    x = words[:, level % 4] ^ np.uint64((level // 4 + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Bit levels that send distinct digests to distinct slots 0..n-1, and each digest's slot.

    A digest alone at its position of a level owns that position's bit; the rest
    move on to the next level.  A slot is the number of set bits before its own.
    """
    levels, slots, left, used = [], np.empty(len(words), np.int64), np.arange(len(words)), 0
    while len(left):
        size = max(8, 2 * len(left))
        at = _positions(words[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        owns = alone[at]
        slots[left[owns]] = used + (np.cumsum(alone) - 1)[at[owns]]
        levels.append(np.packbits(alone).tobytes() + size.to_bytes(8, "little"))
        used, left = used + int(alone.sum()), left[~owns]
    return levels, slots


def find_slots(levels: list[bytes], words: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has a bit for it."""
    slots, left, used = np.full(len(words), -1, np.int64), np.arange(len(words)), 0
    for k, level in enumerate(levels):
        size = int.from_bytes(level[-8:], "little")
        bits = np.unpackbits(np.frombuffer(level[:-8], np.uint8), count=size).astype(bool)
        at = _positions(words[left], k, size)
        here = bits[at]
        slots[left[here]] = used + (np.cumsum(bits) - 1)[at[here]]
        used, left = used + int(bits.sum()), left[~here]
    return slots


def _words(digest: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digest)), np.uint64).reshape(-1, 4)


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    levels, slots = perfect_hash(_words(rows["digest"]))
    rows = rows.iloc[np.argsort(slots)]
    column = lambda name: rows[name].to_numpy(np.int64).tobytes()
    return pd.DataFrame([[key[0], levels, b"".join(map(bytes, rows["digest"])), column("keep_id"), column("points"),
                          column("copies")]], columns=["shard", "levels", "digests", "doc_ids", "points", "copies"])


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def build_index(best: DataFrame, shards: int) -> DataFrame:
    """The index over distinct digests, one row per shard."""
    return best.select("*", _shard(shards)).groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA)


def _merge(key: tuple, new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    columns = ["digest", "keep_id", "points", "copies"]
    if index.empty:
        return new[columns]
    shard = index.iloc[0]
    known = np.frombuffer(shard["digests"], np.uint64).reshape(-1, 4)
    keep, points, copies = (np.frombuffer(shard[c], np.int64).copy() for c in ("doc_ids", "points", "copies"))
    rest = new[columns]
    if len(new):
        words = _words(new["digest"])
        slots = find_slots(list(shard["levels"]), words)
        member = (slots >= 0) & (known[slots] == words).all(axis=1)
        at, hit = slots[member], new[member]
        new_id, new_points = hit["keep_id"].to_numpy(np.int64), hit["points"].to_numpy(np.int64)
        better = (new_points > points[at]) | ((new_points == points[at]) & (new_id < keep[at]))
        keep[at], points[at] = np.where(better, new_id, keep[at]), np.where(better, new_points, points[at])
        copies[at] += hit["copies"].to_numpy(np.int64)
        rest = new.loc[~member, columns]
    whole = known.tobytes()
    slots = pd.DataFrame({"digest": [whole[i:i + 32] for i in range(0, len(whole), 32)], "keep_id": keep,
                          "points": points, "copies": copies})
    return pd.concat([slots, rest], ignore_index=True)


def look_up(best: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Merge new distinct digests into the indexed ones: one row per digest of either side."""
    return (best.select("*", _shard(shards)).groupBy("shard")
            .cogroup(index.groupBy("shard")).applyInPandas(_merge, BEST_SCHEMA))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every document with the document that stays for its text.

    Documents are taken in two loads in the order of their ids: the older half is
    indexed, and the newer half is looked up in that index.  Returns ``doc_id,
    keep_id, group_size, kept, text_sha256``; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-dedup")
    digests(docs).write.parquet(f"{folder}/digests")
    keyed = spark.read.parquet(f"{folder}/digests")
    first, last, rows = keyed.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    middle = 0 if first is None else (first + last) // 2
    shards = max(1, -(-rows // SLOTS_PER_SHARD))
    build_index(best_copies(keyed.where(F.col("doc_id") <= middle)), shards).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    newer = best_copies(keyed.where((F.col("doc_id") > middle) | F.col("doc_id").isNull()))
    look_up(newer, index, shards).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("points") == F.col("most"))  # an id may stand for several texts
    return keyed.join(groups.withColumnRenamed("points", "most"), "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), stays.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

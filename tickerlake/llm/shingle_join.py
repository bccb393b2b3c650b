"""Near-duplicate documents: all links of at least a given Jaccard similarity, and their components.

A text is the set of its distinct runs of ``size`` words (one run where it has
fewer words).  Equal sets are one node from the start.  Others are found by token
prefixes.  A set of n tokens shares all but a few with any similar set, so of its
first tokens in a common order some must be shared.  Here rare tokens come first
and are indexed one by one.  Tokens of large families of near copies, or of
passages that many documents hold, would make endless posting lists; those are
indexed in pairs, in a prefix extended so far that one pair at least is shared.

1. A short list per text (its least hashes) rules out most texts exactly: too few
   of the listed tokens occur in any other list.
2. The rest have their whole sets indexed by single tokens and token pairs.
3. In each posting list, the member with the fewest tokens of its own is the hub.
   Every member is compared with its hubs.
4. Members of one hub's circle that are still in different components are
   compared through bit maps of the hub's tokens, in blocks of bounded size, which
   give an upper bound of the overlap.  What passes is verified on the whole sets.

No link is lost and no list is cut.  A null or empty text has no tokens and links
with nothing.  Repeated rows are equal sets.  Tokens are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from hashlib import blake2b
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import Words, blocks, mix
from tickerlake.operators.graph import connected_components
from tickerlake.session import run_dir

RARE = 8  # a token in more texts than this is indexed in pairs
BLOCK = 400  # members of a hub's circle compared at once
BITS = 1 << 26  # size of the bit maps that drop rows before a join: 8 MB, whatever the data
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts)
    hashed = mix(words.hashes())[words.codes]
    runs = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashed[k:len(hashed) - size + 1 + k])
    for start, end in zip(words.offsets, words.offsets[1:]):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        elif end > start:
            digest = blake2b(hashed[start:end].tobytes(), digest_size=8, person=b"short").digest()
            yield np.frombuffer(digest, np.uint64)
        else:
            yield np.empty(0, np.uint64)


def _least(percent: int, n):
    """The least overlap of a set of n tokens with any set similar to it."""
    return -(-percent * n // 100)


def _node(tokens: np.ndarray) -> int | None:
    return int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True) if len(tokens) else None


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)))


def _sets(docs: DataFrame, size: int, percent: int | None) -> DataFrame:
    """``doc_id, node, n, tokens``; with a percentage, only as many of the least tokens as step 1 needs."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = list(text_sets(block["text"], size))
            lengths = [len(s) for s in sets]
            kept = sets if percent is None else [s[:n - _least(percent, n) + 1 + 3 * n // 20] for s, n in zip(sets, lengths)]
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(map(_node, sets), pa.int64()), pa.array(lengths, pa.int64()), _lists(kept)],
                                             ["doc_id", "node", "n", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, "doc_id long, node long, n long, tokens array<long>")


def _token_counts(sets: DataFrame) -> DataFrame:
    """``token, texts`` of the tokens that two sets at least hold."""
    return sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")


def _shared_tokens(sets: DataFrame, often: DataFrame) -> DataFrame:
    """``node, n, token, texts`` of the tokens that two sets at least hold, which ``often`` counts."""
    return sets.select("node", "n", F.explode("tokens").alias("token")).join(often, "token")


def signatures(n: int, common: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any similar set has one too.

    ``tokens`` are those that other sets hold as well, ``common`` marks the
    frequent ones.  The set's own tokens come first in the order and need no key.
    """
    own = n - len(tokens)
    needed = n - int(_least(percent, n)) + 1 - own
    tokens, common = tokens.view(np.uint64), common.astype(bool)
    rare = np.sort(tokens[~common])[:max(0, needed)]
    needed -= len(rare)
    keys = [mix(rare)]
    if needed > 0:
        frequent = np.sort(tokens[common])
        # Pairs are made within classes; their number goes with the size, and similar sets of the next size class use both.
        for scale in {int(m).bit_length() for m in (_least(percent, n), n, n * 100 // percent)}:
            classes = (mix(frequent ^ np.uint64(scale)) % np.uint64(max(1, (1 << scale) // 32))).astype(np.int64)
            order = np.argsort(classes, kind="stable")
            new_class = np.diff(classes[order], prepend=-1) != 0
            extra = np.ones(len(frequent), np.int64)  # a class counts from its second token on
            extra[order[new_class]] = 0
            end = int(np.searchsorted(np.cumsum(extra), needed)) + 1
            order = np.argsort(classes[:end], kind="stable")
            token, group = frequent[:end][order], classes[:end][order]
            for gap in range(1, end):
                same = group[gap:] == group[:-gap]
                if not same.any():
                    break
                keys.append(mix(mix(token[:-gap][same]) + token[gap:][same] + np.uint64(scale)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _few_own(own: Column, n: Column, percent: int) -> Column:
    """Whether a set of n tokens, of which no other set has ``own``, can be similar to any."""
    return own * percent <= (100 - percent) * n


def _index(shared: DataFrame, percent: int) -> DataFrame:
    """``key, node, own``: the posting lists; ``own`` counts the tokens that no other set has."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pandas().itertuples():
                tokens = np.concatenate([row.rare, row.common]).astype(np.int64)
                keys = signatures(row.n, np.arange(len(tokens)) >= len(row.rare), tokens, percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), row.node)), pa.array(np.full(len(keys), row.n - len(tokens)))],
                                                 ["key", "node", "own"])

    common = F.col("texts") > RARE
    return (shared.groupBy("node", "n").agg(F.collect_list(F.when(common, F.col("token"))).alias("common"),  # bounded by one text
                                            F.collect_list(F.when(~common, F.col("token"))).alias("rare"))
            .where(_few_own(F.col("n") - F.size("common") - F.size("rare"), F.col("n"), percent))
            .mapInArrow(build, "key long, node long, own long"))


def _marked(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Adds ``perhaps``: false only if the value is not among those of ``ids``, by a bit map of fixed size."""
    place = F.pmod(F.xxhash64(F.col(column)), F.lit(BITS)) + 1
    bits = (ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).repartition("part")
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    placed = rows.select("*", F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    held = F.expr("shiftright(int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) & 1 = 1")
    return placed.join(F.broadcast(bits), "part", "left").select(*rows.columns, F.coalesce(held, F.lit(False)).alias("perhaps"))


def _perhaps_in(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose value may be among those of ``ids``: keeps most others out of the shuffle of the join that decides."""
    return _marked(rows, column, ids).where("perhaps").drop("perhaps")


def _perhaps_shared(sets: DataFrame, often: DataFrame) -> DataFrame:
    """``node, n, token`` of the tokens that may be among those ``often`` counts."""
    return _perhaps_in(sets.select("node", "n", F.explode("tokens").alias("token")), "token", often)


def _held(tokens: DataFrame) -> DataFrame:
    """``node, n, held``: how many of the tokens each set has."""
    return tokens.groupBy("node", "n").agg(F.count("*").alias("held"))


def _one_each(sets: DataFrame, kept: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """``node, n, tokens`` of each distinct set; only sets that may have copies are shuffled and written again."""
    copied = kept(sets.groupBy("node").count().where("count > 1").select("node"), f"{name}-copied")
    marked = _marked(sets.select("node", "n", "tokens"), "node", copied)
    once = kept(marked.where("perhaps").dropDuplicates(["node"]), f"{name}-once")
    return marked.where("not perhaps").unionByName(once).drop("perhaps")


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the overlap of ``node`` and ``hub``, and a bit for each token of the hub that the node has."""
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, bits = [], []
            for tokens, hub_tokens in zip(batch["tokens"], batch["hub_tokens"]):
                held = np.isin(hub_tokens.values.to_numpy(), tokens.values.to_numpy(), assume_unique=True)
                shared.append(int(held.sum()))
                bits.append(np.packbits(held).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("hub", "node", "own", "n", "m")), pa.array(shared, pa.int64()), pa.array(bits, pa.binary())],
                                             ["hub", "node", "own", "n", "m", "shared", "bits"])

    hubs = sets.select(F.col("node").alias("hub"), F.col("n").alias("m"), F.col("tokens").alias("hub_tokens"))
    return (pairs.join(_perhaps_in(sets.select("node", "n", "tokens"), "node", pairs), "node")
            .join(_perhaps_in(hubs, "hub", pairs), "hub")
            .select("hub", "node", "own", "n", "m", "tokens", "hub_tokens")
            .mapInArrow(overlap, "hub long, node long, own long, n long, m long, shared long, bits binary"))


def _across(percent: int):
    """Pairs of a hub's circle in different components whose overlap may suffice."""
    def pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, a, b = key
        left, right = rows[rows["block"] == a], rows[rows["block"] == b]
        held = [np.unpackbits(np.frombuffer(b"".join(map(bytes, part["bits"])), np.uint8).reshape(len(part), -1), axis=1).astype(np.float32)
                for part in (left, right)]
        spare = [(part["n"] - part["shared"] - part["own"]).to_numpy() for part in (left, right)]
        most = held[0] @ held[1].T + np.minimum(spare[0][:, None], spare[1][None, :])
        n = left["n"].to_numpy()[:, None] + right["n"].to_numpy()[None, :]
        apart = left["label"].to_numpy()[:, None] != right["label"].to_numpy()[None, :]
        i, j = np.nonzero(apart & (100 * most >= percent * (n - most)))
        return pd.DataFrame({"node": left["node"].to_numpy()[i], "hub": right["node"].to_numpy()[j]})

    return pairs


def _leftover_pairs(circles: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of one circle that may be similar and are not connected yet."""
    member = (circles.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    split = (member.groupBy("hub").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("members"))
             .where("least != most").select("hub", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = (member.join(split, "hub").withColumn("block", block).select("*", other)
             .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")))
    # Few bytes but much work: a number of partitions of its own keeps the blocks from being put into one task.
    tasks = 4 * circles.sparkSession.sparkContext.defaultParallelism
    found = (dealt.select("hub", "a", "b", "block", "node", "n", "own", "shared", "bits", "label").repartition(tasks, "hub", "a", "b")
             .groupBy("hub", "a", "b").applyInPandas(_across(percent), "node long, hub long"))
    return found.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()


def near_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row; components carry their least ``doc_id``."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shingle-join")

    def kept(df: DataFrame, name: str) -> DataFrame:
        # What a step shuffled is of no use once its result is written; it would fill the disks until the end.
        before = spark.conf.get(CLEANUP, "false")
        spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(CLEANUP, before)
        return spark.read.parquet(f"{folder}/{name}")

    lists = kept(_sets(docs, size, percent), "lists")
    # Smaller sets are similar only if equal.
    nodes = _one_each(lists.where(f"n >= {percent // (100 - percent)}"), kept, "lists")
    # Of a similar pair, the text whose list ends first shares all of it but the few tokens that may differ.
    enough = 1 + F.floor(3 * F.ceil(F.col("n") * percent / 100) / 20)
    often = kept(_token_counts(nodes), "often")
    held_enough = F.col("held") >= enough
    # The bit map alone rules out most texts, whose tokens need not be sent to the join.
    possible = kept(_held(_perhaps_shared(nodes, often)).where(held_enough).select("node"), "possible")
    tokens = _perhaps_shared(_perhaps_in(nodes, "node", possible), often)
    likely = _held(tokens.join(often, "token", "left_semi")).where(held_enough).select("node")
    chosen = kept(lists.join(likely, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "likely").select("doc_id")
    texts = _perhaps_in(docs.select("doc_id", "text"), "doc_id", chosen)
    sets = kept(_sets(texts.join(chosen.distinct(), "doc_id"), size, None).where("node is not null"), "sets")
    sets = _one_each(sets, kept, "sets")  # rows may repeat an id
    common = kept(_token_counts(sets), "common")
    close = kept(_held(_perhaps_shared(sets, common)).where(_few_own(F.col("n") - F.col("held"), F.col("n"), percent)).select("node"), "close")
    index = kept(_index(_shared_tokens(_perhaps_in(sets, "node", close), common), percent), "index")
    hubs = (index.groupBy("key").agg(F.min(F.struct("own", "node")).alias("best"), F.count("*").alias("members"))
            .where("members > 1").select("key", F.col("best.node").alias("hub")))
    # Written pairs have a known size, so that few of them are sent to the sets and not the sets to them.
    members = kept(index.join(hubs, "key").where("hub != node").select("hub", "node", "own").distinct(), "members")
    circles = kept(_compare(members, sets), "circles")
    direct = circles.where(_similar(F.col("shared"), F.col("n"), F.col("m"), percent))
    links = direct.select(F.col("hub").alias("src"), F.col("node").alias("dst"))
    labels = connected_components(links)
    pairs = kept(_leftover_pairs(circles, labels, percent).withColumn("own", F.lit(0).cast("long")), "pairs")
    more = kept(_compare(pairs, sets).where(_similar(F.col("shared"), F.col("n"), F.col("m"), percent))
                .select(F.col("hub").alias("src"), F.col("node").alias("dst")), "more")
    # Components so far count as nodes joined by their own links.
    labels = connected_components(labels.select(F.col("node").alias("src"), F.col("label").alias("dst")).unionByName(more))
    rows = lists.select("doc_id", "n", "node").join(labels, "node", "left").select("doc_id", "n", F.coalesce("label", "node").alias("label"))
    least = rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "label", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))

"""Connected components by iterative DataFrame joins, and the symbol co-mention graph.

An article (URL) filed under several symbols links them.  Rather than emitting
every pair of symbols per URL, each URL links its symbols to the URL's least
symbol (a star), which preserves connectivity with one edge per (URL, symbol).

Components alternate two steps until the links stop changing.  The first hangs
every node's greater neighbours on the least node it knows; the second hangs a
node's lesser neighbours on the least of them.  Both keep components whole, and
long chains shrink by a factor each time, so the number of steps grows with the
logarithm of a chain's length.  Each step is a grouped minimum (combined
map-side) and an equi-join, checkpointed to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import shared_dir


def co_mention_edges(news: DataFrame) -> DataFrame:
    """Star edges ``(src, dst)`` linking each URL's symbols to its least symbol."""
    filed = news.where(F.col("url").isNotNull() & F.col("symbol").isNotNull()).select("url", "symbol").distinct()
    hub = filed.groupBy("url").agg(F.min("symbol").alias("hub"))
    return (filed.join(hub, "url").where(F.col("symbol") != F.col("hub"))
            .select(F.col("hub").alias("src"), F.col("symbol").alias("dst")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of an edge ``(src, dst)`` except each component's least node, its label."""
    shared_dir(edges.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
             .where(F.col("node") != F.col("label")).distinct().checkpoint())
    before, after = None, _fingerprint(links)
    while before != after:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = links.groupBy("node").agg(F.min("label").alias("root"))
        # A node without lesser neighbours is the least it knows.
        hung = (both.join(least, "node", "left").where(F.col("label") > F.col("node"))
                .select(F.col("label").alias("node"), F.coalesce("root", "node").alias("label"))
                .distinct().checkpoint())
        least = hung.groupBy("node").agg(F.min("label").alias("root"))
        links = (hung.join(least, "node").where(F.col("label") != F.col("root"))
                 .select(F.col("label").alias("node"), F.col("root").alias("label"))
                 .unionByName(least.select("node", F.col("root").alias("label"))).distinct().checkpoint())
        before, after = after, _fingerprint(links)
    return links


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(symbol, component)`` where component is the least symbol of the symbol's component."""
    return (nodes.select("node").distinct().join(connected_components(edges), "node", "left")
            .select(F.col("node").alias("symbol"), F.coalesce("label", "node").alias("component")))

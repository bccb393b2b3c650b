"""How central each symbol is in the news: a random walk over articles that mention several symbols.

From a symbol the walk goes to another one with a chance in proportion to the articles they
share.  No pair of symbols is ever formed for that: what a symbol receives is the sum
over its articles of all their symbols' output, less its own part.  Articles with the
same symbols count as one with a weight.

The scores solve a system of linear equations.  With each score divided by the root of its
symbol's weight the system is symmetric, so conjugate gradients solve it in far fewer
steps than following the walk.  A step is two joins, a sum by article and one by symbol; only two
totals reach the driver, and they also give the bound on the remaining error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import run_dir


def shared_articles(news: DataFrame) -> DataFrame:
    """``article, symbol, articles, size``: a row for each symbol of each set of symbols that articles share.

    ``articles`` counts the distinct URLs with exactly this set; two 64-bit hashes stand for the set.
    """
    filed = news.select("url", "symbol").distinct()
    sets = (filed.groupBy("url").agg(F.count("*").alias("size"), F.sum(F.xxhash64("symbol").cast("decimal(38,0)")).alias("total"),
                                     F.bit_xor(F.xxhash64("symbol", F.lit(1))).alias("mixed"))
            .where("size > 1").groupBy("size", "total", "mixed").agg(F.min("url").alias("url"), F.count("*").alias("articles")))
    return filed.join(sets, "url").select(F.col("url").alias("article"), "symbol", "articles", "size")


def linked_symbols(shared: DataFrame) -> DataFrame:
    """``symbol, links``: with how many others each symbol shares an article, by bit maps of the symbols' numbers."""
    spark, folder = shared.sparkSession, run_dir(shared.sparkSession, "links")
    shared.select("symbol").distinct().withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/symbols")
    number = F.col("number") + 1
    placed = spark.read.parquet(f"{folder}/symbols").select("symbol", F.bitmap_bucket_number(number).alias("bucket"),
                                                            F.bitmap_bit_position(number).alias("bit"))
    bits = shared.join(placed, "symbol").groupBy("article", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return (shared.select("article", "symbol").join(bits, "article").groupBy("symbol", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
            .groupBy("symbol").agg((F.sum(F.bitmap_count("bits")) - 1).alias("links")))


def co_mention_rank(news: DataFrame, damping: float = 0.85, error: float = 1e-7) -> DataFrame:
    """``symbol, links, score`` of every symbol; scores add up to 1, and each is right to ``error`` of its value.

    Symbols that share no article have the same score.
    """
    spark, folder = news.sparkSession, run_dir(news.sparkSession, "co-mention")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shared = kept(shared_articles(news), "shared")
    weights = shared.groupBy("symbol").agg(F.sum(F.col("articles") * (F.col("size") - 1)).alias("weight"), F.sum("articles").alias("own"))
    total, linked, most = (news.select("symbol").distinct().count(), *weights.agg(F.count("*"), F.max("weight")).first())
    if not total:
        return spark.createDataFrame([], "symbol string, links long, score double")
    base = (1 - damping) / (total - damping * (total - linked))  # the score of a symbol without links
    root = F.sqrt("weight")
    state = kept(weights.select("symbol", "weight", "own", F.lit(0.0).alias("x"), (base / root).alias("r"), (base / root).alias("p")), "state-0")
    left = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    step = 0
    # The least eigenvalue of the system is 1 - damping, so this bounds the error of every score.
    while linked and (left * most) ** 0.5 / (1 - damping) > error * base:
        step += 1
        sent = shared.join(state.select("symbol", (F.col("p") / root).alias("out")), "symbol")
        # A window and a merge join: the sums by article and by symbol never pass through the driver, as a broadcast would.
        by_article = sent.select("symbol", "articles", F.sum("out").over(Window.partitionBy("article")).alias("all"))
        received = by_article.groupBy("symbol").agg(F.sum(F.col("articles") * F.col("all")).alias("all"))
        back = (F.col("all") - F.col("own") * F.col("p") / root) / root
        product = kept(state.join(received.hint("merge"), "symbol").select(*state.columns, (F.col("p") - damping * back).alias("q")), f"product-{step}")
        along = left / product.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        rest = F.col("r") - along * F.col("q")
        after = product.agg(F.sum(rest * rest)).first()[0]  # worked out from other totals it would drown in rounding
        state = product.select("symbol", "weight", "own", (F.col("x") + along * F.col("p")).alias("x"), rest.alias("r"),
                               (rest + after / left * F.col("p")).alias("p"))
        left = after
    scores = state.select("symbol", (F.col("x") * root).alias("score")).join(linked_symbols(shared), "symbol")
    return (news.select("symbol").distinct().join(scores, "symbol", "left")
            .select("symbol", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("score", F.lit(base)).alias("score")))

"""News analytics over the staged news rows (one per symbol and URL)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.asof import resolve_asof

# The five sentiment labels the news feed assigns, weakest to strongest.
SENTIMENT_LABELS = ["Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish"]


def source_monthly(articles: DataFrame) -> DataFrame:
    month = F.trunc("time_published", "month")
    return (articles.groupBy("source", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("symbol").alias("symbols")))


def sentiment_daily_counts(articles: DataFrame) -> DataFrame:
    label = F.col("overall_sentiment_label")
    counts = [F.count_if(label == F.lit(v)).alias(v.lower().replace("-", "_")) for v in SENTIMENT_LABELS]
    other = F.count_if(label.isNull() | ~label.isin(SENTIMENT_LABELS)).alias("other")
    return (articles.groupBy("symbol", "time_published")
            .agg(F.count(F.lit(1)).alias("articles"), *counts, other))


def with_last_close(articles: DataFrame, bars: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Each article with its symbol's latest bar on or before the publication date.

    ``probes`` may supply the (symbol, time_published) keys from a cheaper superset
    of the articles, such as the raw news rows, so the deduplicated articles are
    computed once.
    """
    keys = probes if probes is not None else articles
    resolved = resolve_asof(keys, bars.select("symbol", "date", "close"), "symbol", "time_published",
                            "date", ["close"], "bar_date")
    return (articles.select("news_id", "symbol", "url", "time_published")
            .join(resolved, ["symbol", "time_published"], "left")
            .select("news_id", "symbol", "url", "time_published", "bar_date", "close"))


def next_bar_return_by_label(articles: DataFrame, bars: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Mean return from the last bar on/before publication to the first bar after it, per label."""
    dated = articles.where(F.col("time_published").isNotNull())
    keys = probes if probes is not None else dated
    px = bars.select("symbol", "date", "close")
    before = resolve_asof(keys, px, "symbol", "time_published", "date", ["close"], "before_date")
    after = resolve_asof(keys, px, "symbol", "time_published", "date", ["close"], "after_date",
                         direction="forward", inclusive=False)
    both = (before.withColumnRenamed("close", "before_close")
            .join(after.withColumnRenamed("close", "after_close"), ["symbol", "time_published"]))
    # The keys may be a superset of the articles' keys; the final join keeps only the articles'.
    usable = (F.col("before_date").isNotNull() & F.col("after_date").isNotNull()
              & (F.col("before_close") != 0) & (F.col("after_close") != 0))
    moves = both.where(usable).select("symbol", "time_published",
                                      (F.col("after_close") / F.col("before_close") - 1).alias("r"))
    return (dated.select("symbol", "time_published", "overall_sentiment_label")
            .join(moves, ["symbol", "time_published"])
            .groupBy("overall_sentiment_label")
            .agg(F.count(F.lit(1)).alias("articles"), F.avg("r").alias("avg_next_return")))


def multi_symbol_urls(news: DataFrame) -> DataFrame:
    """URLs filed under two or more distinct symbols, with the sorted symbol list."""
    return (news.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.array_sort(F.collect_set("symbol")).alias("symbols"), F.count(F.lit(1)).alias("rows"))
            .select("url", "symbols", F.size("symbols").cast("bigint").alias("n_symbols"), "rows")
            .where(F.col("n_symbols") >= 2))

"""Data-quality checks over the raw and published bar tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bar_rule_violations(bars: DataFrame, feed: str) -> DataFrame:
    """One row per broken rule per bar.  A comparison with a NULL breaks nothing, except ``null_date``."""
    o, h, low, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rules = [
        ("null_date", F.col("date").isNull()),
        ("high_below_low", h < low),
        ("open_outside", (o < low) | (o > h)),
        ("close_outside", (c < low) | (c > h)),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (low <= 0) | (c <= 0)),
        ("negative_volume", v < 0),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return (bars.select(F.explode(broken).alias("rule"), "symbol", "date", "open", "high", "low", "close", "volume")
            .select(F.lit(feed).alias("feed"), "rule", "symbol", "date", "open", "high", "low", "close", "volume"))


def _close_stats(bars: DataFrame, prefix: str) -> DataFrame:
    return (bars.where(F.col("date").isNotNull()).groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), F.min("close").alias(f"{prefix}_close_min"),
                 F.max("close").alias(f"{prefix}_close_max")))


def reconcile_feeds(historical: DataFrame, daily: DataFrame) -> DataFrame:
    """(symbol, date) pairs in both feeds, with each side's close range and whether they agree."""
    both = _close_stats(historical, "hist").join(_close_stats(daily, "daily"), ["symbol", "date"])
    agree = F.when(F.col("hist_close_min").isNull() | F.col("daily_close_min").isNull(), F.lit(None)).otherwise(
        (F.col("hist_close_min") == F.col("hist_close_max")) & (F.col("hist_close_max") == F.col("daily_close_min"))
        & (F.col("daily_close_min") == F.col("daily_close_max")))
    return both.select("symbol", "date", "hist_rows", "daily_rows", "hist_close_min", "hist_close_max",
                       "daily_close_min", "daily_close_max", agree.cast("boolean").alias("agree"))


def coverage(tagged: DataFrame) -> DataFrame:
    """Per (feed, symbol): rows, distinct dates and the covered span."""
    return (tagged.groupBy("feed", "symbol")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("days"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def trading_calendar(*frames: DataFrame) -> DataFrame:
    """Distinct non-null dates of the given frames, each with its position ``day_no`` (1, 2, ...).

    The calendar has one row per trading day, so numbering it in one ordered
    window is bounded by the number of days, not by the data.
    """
    dates = None
    for f in frames:
        d = f.select("date").where(F.col("date").isNotNull())
        dates = d if dates is None else dates.unionByName(d)
    distinct = dates.distinct()
    return distinct.select("date", F.row_number().over(Window.orderBy("date")).alias("day_no"))


def stale_symbols(fact: DataFrame, min_lag: int = 5) -> DataFrame:
    """Symbols whose latest bar is at least ``min_lag`` calendar days behind the table's latest day."""
    cal = trading_calendar(fact)
    total = cal.agg(F.max("day_no")).scalar()
    last = fact.where(F.col("date").isNotNull()).groupBy("symbol").agg(F.max("date").alias("last_date"))
    return (last.join(cal, last["last_date"] == cal["date"])
            .select("symbol", "last_date", (total - F.col("day_no")).cast("bigint").alias("days_behind"))
            .where(F.col("days_behind") >= min_lag))


def missing_days(fact: DataFrame, *calendar_sources: DataFrame) -> DataFrame:
    """Calendar days strictly inside each symbol's span on which the symbol has no row.

    Each symbol's span is turned into its calendar positions with ``sequence``
    and equi-joined to the calendar: the candidate rows are the spans' own days,
    never a product of symbols and dates.
    """
    cal = trading_calendar(fact, *calendar_sources)
    present = fact.where(F.col("date").isNotNull()).select("symbol", "date").distinct()
    spans = (present.groupBy("symbol").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
             .where(F.col("lo") < F.col("hi")))
    lo = cal.select(F.col("date").alias("lo"), F.col("day_no").alias("lo_no"))
    hi = cal.select(F.col("date").alias("hi"), F.col("day_no").alias("hi_no"))
    inner = (spans.join(lo, "lo").join(hi, "hi")
             .where(F.col("hi_no") - F.col("lo_no") >= 2)
             .select("symbol", F.explode(F.sequence(F.col("lo_no") + 1, F.col("hi_no") - 1)).alias("day_no")))
    candidates = inner.join(cal, "day_no").select("symbol", "date")
    return candidates.join(present, ["symbol", "date"], "left_anti")


def normalized_symbol(name: str) -> Column:
    """A ticker without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def case_conflicts(symbol_frames: list[DataFrame]) -> DataFrame:
    """Normalised tickers (trimmed, upper-cased) reached by two or more distinct raw spellings."""
    counts = None
    for f in symbol_frames:
        c = f.select("symbol").where(F.col("symbol").isNotNull()).groupBy("symbol").count()
        counts = c if counts is None else counts.unionByName(c)
    per_spelling = counts.groupBy("symbol").agg(F.sum("count").alias("n"))
    return (per_spelling.groupBy(normalized_symbol("symbol").alias("normalized"))
            .agg(F.array_sort(F.collect_list("symbol")).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.size("variants") >= 2))


def daily_partition_counts(fact: DataFrame) -> DataFrame:
    """Per date: rows, distinct symbols, distinct keys and rows beyond the first per key."""
    return (fact.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols"),
                 F.count_distinct("stock_id").alias("keys"))
            .withColumn("doubled", F.col("rows") - F.col("keys")))

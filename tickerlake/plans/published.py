"""Tables made from the published ones: the reporting mart of symbol days, and the tests of keys and references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.keys import surrogate_key
from tickerlake.operators import asof
from tickerlake.operators import timeseries as ts
from tickerlake.sources import tables

POSITIVE = ["Bullish", "Somewhat-Bullish"]
NEGATIVE = ["Bearish", "Somewhat-Bearish"]


def news_since_last_bar(bars: DataFrame, news: DataFrame) -> DataFrame:
    """``symbol, date, articles, positive, negative``: each article counts for the first bar on or after its day."""
    label = F.col("overall_sentiment_label")
    daily = (news.where(F.col("time_published").isNotNull()).groupBy("symbol", F.col("time_published").alias("day"))
             .agg(F.count("*").alias("articles"), F.count_if(label.isin(POSITIVE)).alias("positive"),
                  F.count_if(label.isin(NEGATIVE)).alias("negative")))
    placed = asof.asof_join(daily, bars.select("symbol", "date"), "symbol", "day", "date", [], "bar_date", direction="forward")
    return (placed.where(F.col("bar_date").isNotNull()).groupBy("symbol", F.col("bar_date").alias("date"))
            .agg(*[F.sum(c).alias(c) for c in ("articles", "positive", "negative")]))


def stock_days(bars: DataFrame, snapshots: DataFrame, news: DataFrame) -> DataFrame:
    """Each bar with its return, the company as of that day and the news since the bar before."""
    profile = ["name", "sector", "industry"]
    dated = snapshots.where(F.col("date").isNotNull()).select("symbol", "date", *profile)
    days = ts.with_returns(bars.select("symbol", "date", "close", "volume"))
    known = asof.asof_join(days, dated, "symbol", "date", "date", profile, "snapshot_date")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("articles", "positive", "negative")]
    return (known.join(news_since_last_bar(bars, news), ["symbol", "date"], "left")
            .select("symbol", "date", "close", "volume", "ret", *profile, *counts))


def _faults(name: str, table: DataFrame, key: str, companies: DataFrame | None, tests: dict[str, Column]) -> DataFrame:
    """``table_name, test, key, symbol, date``: one row per row at fault and test."""
    repeated = table.groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("repeated"))
    checked = table.select(key, "symbol", "date").join(repeated, key, "left")
    tests = {"unique_key": F.col("repeated"), "date_filled": F.col("date").isNull()} | tests
    if companies is not None:
        known = companies.select("symbol").distinct().withColumn("known", F.lit(True))
        checked = checked.join(known, "symbol", "left")
        tests["known_company"] = F.col("known").isNull()
    failed = F.array_compact(F.array(*[F.when(at_fault, F.lit(test)) for test, at_fault in tests.items()]))
    return checked.select(F.lit(name).alias("table_name"), F.explode(failed).alias("test"), F.col(key).alias("key"), "symbol", "date")


def validate(fact: DataFrame, company: DataFrame, news: DataFrame, quarantine_path: str) -> DataFrame:
    """Test the published tables; returns ``table_name, test, rows, failing``, one row per test.

    The rows at fault are written to ``quarantine_path`` with the test's name.
    """
    wrong_key = ~F.col("stock_id").eqNullSafe(surrogate_key("symbol", "date"))
    faults = (_faults("fact_stocks", fact, "stock_id", company, {"key_matches": wrong_key})
              .unionByName(_faults("dim_company", company, "company_id", None, {}))
              .unionByName(_faults("dim_news", news, "news_id", company, {})))
    tables.replace(faults, quarantine_path)
    every = ["unique_key", "date_filled"]
    tested = {"fact_stocks": (fact, [*every, "known_company", "key_matches"]), "dim_company": (company, every),
              "dim_news": (news, [*every, "known_company"])}
    counted = None
    for name, (table, tests) in tested.items():
        part = table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.explode(F.array(*map(F.lit, tests))).alias("test"), "rows")
        counted = part if counted is None else counted.unionByName(part)
    failing = faults.sparkSession.read.parquet(quarantine_path).groupBy("table_name", "test").agg(F.count("*").alias("failing"))
    return (counted.join(failing, ["table_name", "test"], "left")
            .select("table_name", "test", "rows", F.coalesce("failing", F.lit(0)).alias("failing")))

"""Staging models: keyed, deduplicated views over the raw tables.

* historical and daily bars pass every raw row through with a ``stock_id``;
* company snapshots keep one row per (symbol, load date) and fold the analyst
  ratings into buy, hold and sell;
* news keeps the most recently loaded copy of each (symbol, url).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.ratings import rating_consensus
from tickerlake.operators.dedup import greatest_row

BAR_COLUMNS = schemas.HISTORICAL_DATA.fieldNames()
FACT_COLUMNS = schemas.FACT_STOCKS.fieldNames()


def stg_historical(historical: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every historical bar with ``stock_id = md5(symbol-date)``; nothing is dropped.

    ``keep`` names extra leading columns to carry through (such as a load date).
    """
    return historical.select(*keep, surrogate_key("symbol", "date").alias("stock_id"), *BAR_COLUMNS)


def stg_daily(daily: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily-feed bars in the historical shape: ``swap`` is published as ``vwap``."""
    cols = [F.col("swap").alias("vwap") if c == "vwap" else F.col(c) for c in BAR_COLUMNS]
    return daily.select(*keep, surrogate_key("symbol", "date").alias("stock_id"), *cols)


def quotes_to_daily_bars(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reshape quote rows into the daily bar shape; fields a quote does not carry are NULL."""
    return quotes.select(
        *keep,
        F.col("symbol"),
        F.col("timestamp").alias("date"),
        F.col("open"),
        F.col("dayhigh").alias("high"),
        F.col("daylow").alias("low"),
        F.col("price").alias("close"),
        F.lit(None).cast("double").alias("adjclose"),
        F.col("volume"),
        F.lit(None).cast("bigint").alias("unadjustedvolume"),
        F.col("change"),
        F.col("changespercentage").alias("changepercent"),
        F.lit(None).cast("double").alias("swap"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("changeovertime"),
    )


def stg_company(company_info: DataFrame) -> DataFrame:
    """One snapshot per (symbol, load date): the row greatest on the remaining raw columns."""
    one = greatest_row(company_info, ["symbol", "date"])
    return one.select(
        surrogate_key("symbol", "date").alias("company_id"),
        "symbol", "date", "assettype", "name", "description", "exchange", "currency", "country",
        "sector", "industry", "marketcapitalization", "dividendpershare", "analysttargetprice",
        rating_consensus(F.col("analystratingstrongbuy"), F.col("analystratingbuy")).alias("analyst_rating_buy"),
        "analystratinghold",
        rating_consensus(F.col("analystratingstrongsell"), F.col("analystratingsell")).alias("analyst_rating_sell"),
    )


def stg_news(news: DataFrame) -> DataFrame:
    """One article per (symbol, url): the latest load date, ties broken on the other columns."""
    one = greatest_row(news, ["symbol", "url"], first=["date"])
    return one.select(
        surrogate_key("symbol", "url", "date").alias("news_id"),
        "symbol", "title", "url", "time_published", "summary", "source", "overall_sentiment_label", "date",
    )


def publish_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view that is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return spark.table(name)

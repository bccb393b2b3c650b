"""Stored results that are brought up to date from changes: moving averages and daily article sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.operators import timeseries as ts
from tickerlake.sources import tables

AVERAGES = ["symbol", "date", "close", "sma_50", "sma_200"]
LONGEST = 200


# --- moving averages ------------------------------------------------------------------------

def store_averages(bars: DataFrame, path: str) -> None:
    """Compute the moving averages of all bars into a new table at ``path``."""
    tables.replace(ts.moving_averages(bars), f"{path.rstrip('/')}/version=0")


def read_averages(spark: SparkSession, path: str) -> DataFrame:
    """Each symbol's rows of its latest version, with ``version``."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy("symbol").agg(F.max("version").alias("version"))
    return stored.join(latest, ["symbol", "version"]).select(*AVERAGES, "version")


def changed_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """``symbol, date`` of the bars that are new or gone or have another close."""
    sides = [rows.select("symbol", "date", F.struct("close").alias(name)) for name, rows in (("old", before), ("new", after))]
    return sides[0].join(sides[1], ["symbol", "date"], "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("symbol", "date")


def refresh_averages(before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """Bring the table at ``path`` from the bars ``before`` to the bars ``after`` a merge.

    Returns all rows with ``refreshed``: whether a change reached the row's 200 latest bars.
    Only changed symbols are written, as a new version of theirs; their bars are read from 199
    before the first change on.  Without changes nothing is written.
    """
    spark = before.sparkSession
    stored = read_averages(spark, path)
    newest = stored.agg(F.max("version")).first()[0] or 0
    changes = changed_bars(before, after)
    first = changes.groupBy("symbol").agg(F.min("date").alias("first_change"))
    by_date = Window.partitionBy("symbol").orderBy("date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = after.join(first, "symbol").select("symbol", "date", "close", "first_change", F.lag("date", LONGEST - 1).over(by_date).alias("opens"))
    # A row's window opens 199 bars earlier; those of the rows from the first change on are all that is needed.
    needed = F.min(F.when(F.col("date") >= F.col("first_change"), F.coalesce("opens", F.lit("0001-01-01").cast("date")))).over(Window.partitionBy("symbol"))
    reached = bars.withColumn("needed", needed).where(F.col("date") >= F.col("needed"))
    marked = changes.select("symbol", "date", F.col("date").alias("changed"))
    latest = (reached.select("symbol", "date", "opens").join(marked, ["symbol", "date"], "full")
              .withColumn("latest", F.max("changed").over(upto)))
    reach = latest.where(F.col("latest") >= F.coalesce("opens", "latest")).select("symbol", "date")
    fresh = ts.moving_averages(reached).join(reach, ["symbol", "date"], "left_semi")
    kept = stored.join(first, "symbol", "left_semi").join(reach, ["symbol", "date"], "left_anti").join(after, ["symbol", "date"], "left_semi")
    version = f"{path.rstrip('/')}/version={newest + 1}"
    rows = fresh.withColumn("refreshed", F.lit(True)).unionByName(kept.select(*AVERAGES, F.lit(False).alias("refreshed")))
    if not first.isEmpty():
        tables.replace(rows, version)
    now = spark.read.option("mergeSchema", "true").parquet(path)
    latest_version = now.groupBy("symbol").agg(F.max("version").alias("version"))
    flag = (F.col("version") > newest) & F.col("refreshed") if "refreshed" in now.columns else F.lit(False)
    return now.join(latest_version, ["symbol", "version"]).select(*AVERAGES, F.coalesce(flag, F.lit(False)).alias("refreshed"))


# --- distinct articles by load date ------------------------------------------------------------

# 65,536 registers: a relative standard error of 0.4 %; days with few articles take a few hundred bytes.
ARTICLE_LG_K = 16


def store_article_sketches(news: DataFrame, path: str, after: object = None) -> None:
    """Add a sketch of each load date's distinct URLs to the table at ``path``.

    ``after`` is the latest load date stored so far: the filter reaches the scan, so that older
    news is not read again.
    """
    new = news.where(F.col("date").isNotNull() if after is None else F.col("date") > F.lit(after))
    tables.append(new.groupBy("date").agg(F.hll_sketch_agg("url", ARTICLE_LG_K).alias("urls")), path)


def calendar_ranges(days: DataFrame) -> DataFrame:
    """``first_day, last_day``: every day, the months and years that hold one, and the whole span; equal ones once."""
    month, year = F.trunc("date", "month"), F.trunc("date", "year")
    spans = [(F.col("date"), F.col("date")), (month, F.last_day("date")), (year, F.date_add(F.add_months(year, 12), -1))]
    ranges = [days.select(a.alias("first_day"), b.alias("last_day")) for a, b in spans]
    whole = days.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day")).where("first_day is not null")
    return ranges[0].unionByName(ranges[1]).unionByName(ranges[2]).unionByName(whole).distinct()


def articles_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first_day, last_day, urls_est`` for each range, both ends included, from the stored sketches alone."""
    span = F.sequence("first_day", "last_day")
    by_day = ranges.distinct().select("first_day", "last_day", F.explode(F.when(F.col("first_day") <= F.col("last_day"), span)).alias("date"))
    merged = (by_day.join(sketches, "date").groupBy("first_day", "last_day")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("urls_est")))
    return (ranges.distinct().join(merged, ["first_day", "last_day"], "left")
            .select("first_day", "last_day", F.coalesce("urls_est", F.lit(0)).alias("urls_est")))

"""Quote indicators recomputed from history bars.

A quote's 50-day average is the mean close of the 50 latest history bars on or
before the quote's day, and its year high the greatest high among bars dated
within the 365 days ending on that day.  Both are evaluated in one ordered pass
per symbol over the union of the distinct quote days and the history bars (one
per day), so a window partition is bounded by the calendar:

* the 50-bar mean is computed on the bars themselves and carried forward to
  each quote day with ``last(..., ignorenulls)``;
* the year high is a range frame over the day number, in which quote days carry
  no price and so contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVG_BARS = 50
YEAR_DAYS = 365


def quote_indicator_check(quotes: DataFrame, history_bars: DataFrame) -> DataFrame:
    by_day = Window.partitionBy("symbol").orderBy("date")
    last_n = by_day.rowsBetween(-(AVG_BARS - 1), Window.currentRow)
    full = F.count(F.lit(1)).over(last_n) == AVG_BARS
    bars = history_bars.select(
        "symbol", "date", "high",
        F.struct(F.when(full, F.avg("close").over(last_n)).alias("avg50")).alias("_avg"),
        F.lit(0).alias("_side"))
    days = (quotes.where(F.col("timestamp").isNotNull())
            .select("symbol", F.col("timestamp").alias("date")).distinct()
            .select("symbol", "date", F.lit(None).cast("double").alias("high"),
                    F.lit(None).cast(bars.schema["_avg"].dataType).alias("_avg"), F.lit(1).alias("_side")))
    both = bars.unionByName(days).withColumn("_day", F.unix_date("date"))
    ordered = Window.partitionBy("symbol").orderBy("_day", "_side")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = Window.partitionBy("symbol").orderBy("_day").rangeBetween(-(YEAR_DAYS - 1), Window.currentRow)
    resolved = (both.select("symbol", "date", "_side",
                            F.last("_avg", ignorenulls=True).over(running).alias("_avg"),
                            F.max("high").over(year).alias("yearhigh_calc"))
                .where(F.col("_side") == 1)
                .select("symbol", F.col("date").alias("timestamp"), F.col("_avg.avg50").alias("avg50_calc"),
                        "yearhigh_calc"))
    return (quotes.select("symbol", "timestamp", "priceavg50", "yearhigh")
            .join(resolved, ["symbol", "timestamp"], "left")
            .select("symbol", "timestamp", "priceavg50", "avg50_calc", "yearhigh", "yearhigh_calc"))

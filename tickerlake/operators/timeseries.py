"""Per-symbol time series over canonical daily bars.

Every window here is partitioned by symbol and ordered by date.  Input bars are
one per (symbol, date) (``tickerlake.operators.bars.daily_bars``), so a window
partition holds at most one row per trading day of one symbol: its size is
bounded by the calendar, not by the data volume, however hot the symbol.
Frames are counted in bars, not calendar days.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def with_returns(bars: DataFrame) -> DataFrame:
    """Adds ``prev_date, prev_close, ret``: the return from each symbol's previous bar (calendar gaps ignored)."""
    return (bars.withColumn("prev_date", F.lag("date").over(_by_symbol()))
            .withColumn("prev_close", F.lag("close").over(_by_symbol()))
            .withColumn("ret", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns; a symbol's first bar has none and is left out."""
    return (with_returns(bars.select("symbol", "date", "close")).where(F.col("prev_date").isNotNull())
            .select("symbol", "date", "close", "prev_date", "prev_close", "ret"))


def _trailing_mean(col: str, n: int):
    frame = _by_symbol().rowsBetween(-(n - 1), Window.currentRow)
    full = (F.count(F.lit(1)).over(frame) == n) & (F.count(col).over(frame) == n)
    return F.when(full, F.avg(col).over(frame))


def moving_averages(bars: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Simple moving averages of close over the latest ``short`` and ``long`` bars.

    NULL until a full window exists or when any close in the window is NULL.
    """
    return bars.select("symbol", "date", "close",
                       _trailing_mean("close", short).alias(f"sma_{short}"),
                       _trailing_mean("close", long).alias(f"sma_{long}"))


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the latest ``n`` returns (NULL until ``n`` exist, or if any is NULL)."""
    frame = _by_symbol().rowsBetween(-(n - 1), Window.currentRow)
    full = (F.count(F.lit(1)).over(frame) == n) & (F.count("ret").over(frame) == n)
    return returns.select("symbol", "date", "ret", F.when(full, F.stddev_samp("ret").over(frame)).alias(f"vol_{n}"))


def ema_close(bars: DataFrame, span: int = 20) -> DataFrame:
    """Exponential moving average of close with ``alpha = 2 / (span + 1)``.

    Seeded by the first non-NULL close; a NULL close carries the previous value.
    The recursion is sequential, which built-in window functions cannot express,
    so each symbol's bars (at most one per trading day) go through one pandas
    function call, exchanged with the JVM as Arrow batches.
    """
    alpha = 2.0 / (span + 1)
    name = f"ema_{span}"

    # Self-contained so that executors need only numpy and pandas to run it.
    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        close = pdf["close"].astype("float64")
        return pdf.assign(**{name: close.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()})

    schema = f"symbol string, date date, close double, {name} double"
    return bars.select("symbol", "date", "close").groupBy("symbol").applyInPandas(per_symbol, schema)


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each symbol's largest peak-to-trough fall of close, with the peak and trough dates.

    ``peak`` is the running maximum of close; the date a peak was first reached is
    carried forward from the bars that set a new maximum, so no group is ever
    collected.  While all closes are 0 there is no fall.  The trough is the earliest bar with the least ``close / peak - 1``.
    """
    priced = bars.where(F.col("close").isNotNull()).select("symbol", "date", "close")
    upto = _by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _by_symbol().rowsBetween(Window.unboundedPreceding, -1)
    prior_peak = F.max("close").over(before)
    new_peak = prior_peak.isNull() | (F.col("close") > prior_peak)
    df = priced.select("symbol", "date", "close",
                       F.max("close").over(upto).alias("peak"),
                       F.when(new_peak, F.col("date")).alias("_peak_start"))
    df = df.select("symbol", "date", F.coalesce(F.try_divide("close", "peak") - 1, F.lit(0.0)).alias("drawdown"),
                   F.last("_peak_start", ignorenulls=True).over(upto).alias("peak_date"))
    worst = F.min(F.struct("drawdown", "date", "peak_date"))
    return df.groupBy("symbol").agg(worst.alias("w")).select(
        "symbol", F.col("w.drawdown").alias("max_drawdown"), F.col("w.peak_date").alias("peak_date"),
        F.col("w.date").alias("trough_date"))


def concurrent_drawdowns(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector, the most symbols below their greatest close so far on one calendar day, and when.

    Each bar that changes a symbol's state adds or takes one from its sector's count; so does
    the day after its last bar.  Changes are summed by day first, so that the running count
    of a sector goes over calendar days at most.  ``sectors`` has one row per symbol.
    """
    upto = _by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = (F.col("close") < F.max("close").over(upto)).cast("int")
    states = bars.where(F.col("close").isNotNull()).select("symbol", "date", below.alias("below"))
    before, last = F.lag("below", 1, 0).over(_by_symbol()), F.lead("date").over(_by_symbol()).isNull()
    changes = states.select("symbol", "date", "below", (F.col("below") - before).alias("change"), last.alias("last"))
    ends = changes.where("last").select("symbol", F.date_add("date", 1).alias("date"), (-F.col("below")).alias("change"))
    in_sector = (changes.select("symbol", "date", "change").unionByName(ends)
                 .join(sectors.where(F.col("sector").isNotNull()).select("symbol", "sector"), "symbol"))
    by_day = Window.partitionBy("sector").orderBy("date")
    counted = (in_sector.groupBy("sector", "date").agg(F.sum("change").alias("change"))
               .select("sector", "date", F.sum("change").over(by_day).alias("below"),
                       F.datediff(F.lead("date").over(by_day), "date").alias("days")))
    most = (counted.groupBy("sector", "below").agg(F.min("date").alias("first_day"), F.sum("days").alias("days"))
            .groupBy("sector").agg(F.max(F.struct("below", "first_day", "days")).alias("m")))
    some = F.col("m.below") > 0
    return (in_sector.groupBy("sector").agg(F.countDistinct("symbol").alias("symbols")).join(most, "sector")
            .select("sector", "symbols", F.col("m.below").alias("most_below"), F.when(some, F.col("m.first_day")).alias("first_day"),
                    F.when(some, F.col("m.days")).otherwise(0).alias("days")))


def activity_cube(bars: DataFrame) -> DataFrame:
    """Bars, volume and mean return by every subset of ``sector, exchange, month``, from one scan.

    ``by_*`` tell a subtotal from a group whose value is unknown.
    """
    keys = ["sector", "exchange", "month"]
    totals = [F.sum(c).alias(c) for c in ("bars", "volume", "ret", "rets")]
    finest = bars.groupBy(*keys).agg(F.count("*").alias("bars"), F.sum("volume").alias("volume"), F.sum("ret").alias("ret"), F.count("ret").alias("rets"))
    return (finest.cube(*keys).agg(*[(F.grouping(key) == 0).alias(f"by_{key}") for key in keys], *totals)
            .select(*[f"by_{key}" for key in keys], *keys, "bars", "volume", F.try_divide("ret", "rets").alias("avg_return")))


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Monday-to-Sunday resampling: first open, greatest high, least low, last close, summed volume."""
    week = F.to_date(F.date_trunc("week", F.col("date")))
    return (bars.groupBy("symbol", week.alias("week_start"))
            .agg(F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars")))


def top_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` bars with the greatest ``changepercent`` (ties by symbol)."""
    w = Window.partitionBy("date").orderBy(F.col("changepercent").desc(), F.col("symbol").asc())
    return (bars.where(F.col("changepercent").isNotNull())
            .select("date", F.row_number().over(w).alias("rank"), "symbol", "changepercent", "close")
            .where(F.col("rank") <= k))


def pairwise_return_correlation(returns: DataFrame, symbols: DataFrame, min_days: int = 20) -> DataFrame:
    """Pearson correlation of daily returns for every pair of ``symbols`` that has returns.

    The returns of the listed symbols meet on the date, so the list bounds the rows
    of a day, and the plan is the same for any list.  ``corr`` is NULL when fewer
    than ``min_days`` dates overlap or a side has no variance.
    """
    listed = returns.join(symbols, "symbol", "left_semi").select("symbol", "date", "ret")
    present = listed.select("symbol").distinct()
    a, b = present.select(F.col("symbol").alias("symbol_a")), present.select(F.col("symbol").alias("symbol_b"))
    filled = listed.where(F.col("ret").isNotNull())
    x = filled.select("date", F.col("symbol").alias("symbol_a"), F.col("ret").alias("x"))
    y = filled.select("date", F.col("symbol").alias("symbol_b"), F.col("ret").alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = (x.join(y, "date").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
             .agg(F.count("*").alias("n_days"), varies.alias("varies"),
                  F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r")))
    return (a.join(b, F.col("symbol_a") < F.col("symbol_b")).join(found, ["symbol_a", "symbol_b"], "left")
            .select("symbol_a", "symbol_b", F.coalesce("n_days", F.lit(0)).alias("n_days"),
                    F.when((F.col("n_days") >= min_days) & F.col("varies"), F.col("r")).alias("corr")))


def momentum_groups(bars: DataFrame, lookback: int = 3, groups: int = 5) -> DataFrame:
    """Symbols grouped each month by their return over ``lookback`` months, with each group's next month.

    A symbol takes part when its closes of the month, the earlier and the next month
    all exceed 0.  ``growth`` compounds a group's mean next returns.
    """
    month = F.trunc("date", "month")
    closes = (bars.groupBy("symbol", month.alias("month")).agg(F.max_by("close", "date").alias("close"))
              .withColumn("number", F.year("month") * 12 + F.month("month")))

    def close_at(months: int):
        return F.max("close").over(Window.partitionBy("symbol").orderBy("number").rangeBetween(months, months))

    part = (closes.select("symbol", "month", "close", close_at(-lookback).alias("earlier"), close_at(1).alias("later"))
            .where("close > 0 and earlier > 0 and later > 0")
            .select("symbol", "month", (F.col("close") / F.col("earlier") - 1).alias("signal"),
                    (F.col("later") / F.col("close") - 1).alias("next_return")))
    in_month = Window.partitionBy("month")
    place = F.row_number().over(in_month.orderBy("signal", "symbol")) - 1
    bucket = F.floor(groups * place / F.count("*").over(in_month)) + 1
    grouped = (part.withColumn("bucket", bucket.cast("int")).groupBy("month", "bucket")
               .agg(F.count("*").alias("symbols"), F.avg("signal").alias("avg_signal"), F.avg("next_return").alias("avg_next_return")))
    so_far = Window.partitionBy("bucket").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grouped.withColumn("growth", F.product(1 + F.col("avg_next_return")).over(so_far))

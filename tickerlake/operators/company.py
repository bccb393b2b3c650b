"""Company snapshot analytics over the staged company dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.dedup import top_one

DESCRIPTIVE = ["assettype", "name", "description", "exchange", "currency", "country", "sector", "industry"]
_CONSENSUS = ["analyst_rating_buy", "analystratinghold", "analyst_rating_sell"]


def latest_profile(snapshots: DataFrame) -> DataFrame:
    """Each symbol's snapshot with the greatest non-null date."""
    return top_one(snapshots.where(F.col("date").isNotNull()), ["symbol"], [F.col("date").desc()])


def market_cap_rank(latest: DataFrame, k: int = 10) -> DataFrame:
    """Within each sector, the ``k`` largest companies by market capitalisation (ties by symbol)."""
    w = Window.partitionBy("sector").orderBy(F.col("marketcapitalization").desc(), F.col("symbol").asc())
    return (latest.where(F.col("sector").isNotNull() & F.col("marketcapitalization").isNotNull())
            .select("sector", F.row_number().over(w).alias("rank"), "symbol", "name", "marketcapitalization", "date")
            .where(F.col("rank") <= k))


def _changed(cols: list[str], w: Window) -> F.Column:
    """True when any column differs from the previous row's value (NULL equal to NULL)."""
    same = [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols]
    all_same = same[0]
    for s in same[1:]:
        all_same = all_same & s
    return ~all_same


def consensus_changes(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose (buy, hold, sell) consensus differs from the symbol's previous snapshot."""
    w = Window.partitionBy("symbol").orderBy("date")
    dated = snapshots.where(F.col("date").isNotNull())
    df = dated.select(
        "symbol", "date", F.lag("date").over(w).alias("prev_date"),
        F.col("analyst_rating_buy").alias("buy"), F.col("analystratinghold").alias("hold"),
        F.col("analyst_rating_sell").alias("sell"),
        F.lag("analyst_rating_buy").over(w).alias("prev_buy"),
        F.lag("analystratinghold").over(w).alias("prev_hold"),
        F.lag("analyst_rating_sell").over(w).alias("prev_sell"),
    )
    differs = ~(F.col("buy").eqNullSafe(F.col("prev_buy")) & F.col("hold").eqNullSafe(F.col("prev_hold"))
                & F.col("sell").eqNullSafe(F.col("prev_sell")))
    return df.where(F.col("prev_date").isNotNull() & differs)


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Validity intervals: a new version starts whenever a descriptive attribute changes.

    The version number is a running count of change points, so each version is
    then one group of a plain aggregation.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    dated = snapshots.where(F.col("date").isNotNull()).select("symbol", "date", *DESCRIPTIVE)
    starts = dated.withColumn("_start", F.when(F.lag("date").over(w).isNull(), True).otherwise(_changed(DESCRIPTIVE, w)))
    versioned = starts.withColumn("_version", F.sum(F.col("_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first_of = F.min(F.struct("date", *DESCRIPTIVE))
    per_version = (versioned.groupBy("symbol", "_version")
                   .agg(first_of.alias("_f"), F.count(F.lit(1)).alias("snapshots")))
    wv = Window.partitionBy("symbol").orderBy("_version")
    return per_version.select(
        "symbol", F.col("_f.date").alias("valid_from"),
        F.lead("_f.date").over(wv).alias("valid_to"), "snapshots",
        *[F.col(f"_f.{c}").alias(c) for c in DESCRIPTIVE])

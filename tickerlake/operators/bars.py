"""Canonical daily bars for analytics.

The published fact table may hold several rows per (symbol, date) (two feeds,
reruns, corrections).  Analytics use one bar per (symbol, date): the row with
the greatest volume, then the greatest close, then the remaining columns in
table order, each compared descending with NULL lowest.  Rows with a NULL date
are not bars.  After this step a symbol has at most one row per calendar day,
which bounds every per-symbol window that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.dedup import greatest_row


def daily_bars(fact: DataFrame) -> DataFrame:
    return greatest_row(fact.where(F.col("date").isNotNull()), ["symbol", "date"], first=["volume", "close"])

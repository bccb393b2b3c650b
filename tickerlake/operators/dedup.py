"""Top-one-per-group selection.

``row_number() == 1`` over a window is planned by Spark as ``WindowGroupLimit``
both before and after the shuffle, so each map task forwards at most one row
per group: a key repeated millions of times (a hot symbol, a rerun batch) never
reaches a single task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_low(cols: Sequence[str | Column]) -> list[Column]:
    """Descending sort keys with NULL lowest (that is, last)."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each distinct ``keys`` value (NULL is its own value), the first row under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def greatest_row(df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()) -> DataFrame:
    """Keep the row greatest on ``first`` and then on every remaining column in table order,
    each compared descending with NULL lowest (text by code point)."""
    rest = [c for c in df.columns if c not in keys and c not in first]
    return top_one(df, keys, desc_nulls_low(list(first) + rest))

"""Approximate aggregates built on Spark's mergeable sketches.

* distinct counts use the HyperLogLog sketch aggregate (``hll_sketch_agg``);
  at ``lg_k = 14`` the relative standard error is about 0.8%, and small sets
  stay in the sketch's exact list mode;
* quantiles use ``percentile_approx``, whose rank error is at most ``1/accuracy``;
* heavy hitters use exact per-key counts: a grouped count is combined map-side,
  so it costs one small shuffle of (key, partial count) pairs and needs no sketch.

All of them aggregate partially before the shuffle, so a hot key costs one
partial state per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``col`` values per group."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return (df.where(F.col(col).isNotNull()).groupBy(*group)
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(alias)))


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: ``n`` (non-null values) and approximate quantiles named ``names``."""
    qs = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = (df.where(F.col(col).isNotNull()).groupBy(*group)
           .agg(F.count(F.col(col)).alias("n"), qs.alias("_q")))
    return out.select(*group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all rows (NULL is its own key), with their counts."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.where(F.col("rows_est") >= F.lit(share) * total)

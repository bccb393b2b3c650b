"""Analyst rating helpers.

Overview feeds report five analyst counts as text, with ``-`` meaning unknown.
The loader stores unknown as ``-1``; the company model folds strong-buy + buy
and strong-sell + sell, where ``-1`` dominates and a NULL otherwise propagates.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.casts import strict_long


def rating_sentinel(text: Column) -> Column:
    """``'-'`` becomes -1; anything else must be an integer count (NULL when it is not)."""
    return F.when(text == F.lit("-"), F.lit(-1).cast("bigint")).otherwise(strict_long(text))


def rating_consensus(strong: Column, plain: Column) -> Column:
    """strong + plain, -1 if either is -1, else NULL if either is NULL."""
    return (F.when((strong == -1) | (plain == -1), F.lit(-1).cast("bigint"))
            .otherwise(strong + plain))


# SQL bodies of the two consensus functions, callable by name once registered.
RATING_FUNCTIONS_DDL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION analyst_rating_buy(strong BIGINT, plain BIGINT)
       RETURNS BIGINT
       RETURN CASE WHEN strong = -1 OR plain = -1 THEN CAST(-1 AS BIGINT) ELSE strong + plain END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION analyst_rating_sell(strong BIGINT, plain BIGINT)
       RETURNS BIGINT
       RETURN CASE WHEN strong = -1 OR plain = -1 THEN CAST(-1 AS BIGINT) ELSE strong + plain END""",
]


def register_rating_functions(spark: SparkSession) -> None:
    """Register ``analyst_rating_buy`` and ``analyst_rating_sell`` as session SQL functions.

    They are SQL functions, not Python UDFs, so Catalyst inlines them and they stay in codegen.
    """
    for stmt in RATING_FUNCTIONS_DDL:
        spark.sql(stmt)

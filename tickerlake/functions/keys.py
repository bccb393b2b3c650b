"""Surrogate keys.

A key is the lower-case hex MD5 of the key columns cast to text and joined with
``-``; a NULL part is replaced by a fixed token first (``concat_ws`` would
otherwise skip it and make ``('A', NULL)`` collide with ``('A',)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL key part; it must match previously published keys.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_TOKEN))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))

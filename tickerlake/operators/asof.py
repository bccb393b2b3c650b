"""As-of joins: attach to each row the nearest right-side row of the same key on or before (or after) a date.

Spark has no as-of join, and a range join on ``(symbol, date <= t)`` would pair
every probe with every earlier bar of its symbol.  Instead:

1. the distinct probe keys ``(by, date)`` are taken (a map-side-combined
   aggregate, so a hot symbol with many articles per day shrinks to one row per
   day);
2. probes and right rows are unioned and ordered by date within each ``by``
   value; ``last(..., ignorenulls)`` over a running frame carries the latest
   right row forward (backward search) and the mirror order finds the next one
   (forward search).  A window partition holds one symbol's distinct dates and
   its right rows, which are one per day, so it is bounded by the calendar;
3. the resolved keys are equi-joined back to the probing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_asof(probes: DataFrame, right: DataFrame, by: str, probe_on: str, right_on: str,
                 payload: Sequence[str], matched_name: str, direction: str = "backward",
                 inclusive: bool = True) -> DataFrame:
    """One row per distinct non-null ``(by, probe_on)`` of ``probes`` with the matched right row.

    ``right`` must hold at most one row per ``(by, right_on)``.  The output has
    ``by``, ``probe_on``, ``matched_name`` (the matched ``right_on``) and ``payload``,
    all NULL when nothing matches.
    """
    keys = (probes.select(F.col(by), F.col(probe_on).alias("_k"))
            .where(F.col("_k").isNotNull()).distinct())
    match_type = right.select(F.struct(F.col(right_on).alias(matched_name), *payload).alias("_m")).schema["_m"].dataType
    # Right rows sort before probes of the same date when the match may be on that date.
    right_first = inclusive
    probe_side, right_side = (1, 0) if right_first else (0, 1)
    left = keys.select(by, "_k", F.lit(probe_side).alias("_side"), F.lit(None).cast(match_type).alias("_m"))
    rows = right.where(F.col(right_on).isNotNull()).select(
        F.col(by), F.col(right_on).alias("_k"), F.lit(right_side).alias("_side"),
        F.struct(F.col(right_on).alias(matched_name), *payload).alias("_m"))
    both = left.unionByName(rows)
    if direction == "backward":
        order = [F.col("_k").asc(), F.col("_side").asc()]
    elif direction == "forward":
        order = [F.col("_k").desc(), F.col("_side").asc()]
    else:
        raise ValueError(f"direction must be 'backward' or 'forward', not {direction!r}")
    w = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_hit", F.last("_m", ignorenulls=True).over(w))
    return (found.where(F.col("_side") == probe_side)
            .select(by, F.col("_k").alias(probe_on), *[F.col(f"_hit.{c}").alias(c) for c in [matched_name, *payload]]))


def asof_join(left: DataFrame, right: DataFrame, by: str, left_on: str, right_on: str,
              payload: Sequence[str], matched_name: str, direction: str = "backward",
              inclusive: bool = True) -> DataFrame:
    """``left`` with ``matched_name`` and ``payload`` of its as-of match appended (left join)."""
    resolved = resolve_asof(left, right, by, left_on, right_on, payload, matched_name, direction, inclusive)
    return left.join(resolved, [by, left_on], "left")

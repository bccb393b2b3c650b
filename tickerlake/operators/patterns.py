"""Shapes in each symbol's price history that need an ordered pass over its bars.

Volatility regimes and recoveries after declines depend on bars at any distance, which
window frames cannot reach without pairing bars with each other.  Each symbol's
bars, at most one per trading day, therefore go through one function call as Arrow
data; Spark deals the symbols out.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The least mean square of returns that a span is rated by, so that a span without movement has a finite cost.
LEAST_VARIANCE = 1e-8


def even_spans(squares: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """Ends of the spans that divide a series at least total cost.

    A span of n values with sum ``S`` costs ``n ln v + S / v`` with ``v = max(S / n, 1e-8)``,
    and each cut costs ``penalty``.  The best division of each prefix extends one of a
    shorter prefix.  Cutting a span never makes its own cost higher.  So where a start gives
    a worse cost up to some place than the best division up to there, that place is the
    better start for all that follows, and the worse one is dropped.
    """
    n = len(squares)
    if n < 2 * min_length:
        return [n] if n else []
    sums = np.concatenate([[0.0], np.cumsum(squares)])

    def costs(starts: np.ndarray, end: int) -> np.ndarray:
        size, total = end - starts, sums[end] - sums[starts]
        variance = np.maximum(total / size, LEAST_VARIANCE)
        return size * np.log(variance) + total / variance

    best = np.full(n + 1, np.inf)
    best[0], spans, before = -penalty, np.zeros(n + 1, int), np.zeros(n + 1, int)
    open_starts = np.array([0])
    late: dict[int, np.ndarray] = {}
    for end in range(min_length, n + 1):
        if end >= 2 * min_length:
            open_starts = np.append(open_starts, end - min_length)
        if end in late:
            open_starts = np.setdiff1d(open_starts, late.pop(end), assume_unique=True)
        found = best[open_starts] + costs(open_starts, end) + penalty
        slack = 1e-9 * (1 + abs(found.min()))
        equal = open_starts[found <= found.min() + slack]
        start = equal[np.argmin(spans[equal])]
        best[end], spans[end], before[end] = found.min(), spans[start] + 1, start
        worse = open_starts[found - penalty > best[end] + slack]
        if len(worse):
            late[end + min_length] = worse
    ends = [n]
    while before[ends[-1]]:
        ends.append(int(before[ends[-1]]))
    return ends[::-1]


def volatility_regimes(returns: DataFrame, min_length: int = 20, penalty: float = 3.0) -> DataFrame:
    """Each symbol's returns cut into spans of even volatility, at least ``min_length`` returns long.

    Of all divisions the one of least cost is given; each cut costs ``penalty`` times the
    logarithm of the number of returns.
    """
    def cut(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        squares = rows["ret"].to_numpy() ** 2
        ends = np.array(even_spans(squares, min_length, penalty * np.log(len(squares))))
        starts = np.concatenate([[0], ends[:-1]])
        return pa.table({
            "symbol": rows["symbol"].take(starts), "span": pa.array(np.arange(1, len(ends) + 1), pa.int32()),
            "first_date": rows["date"].take(starts), "last_date": rows["date"].take(ends - 1), "returns": pa.array(ends - starts),
            "volatility": [float(np.sqrt(squares[a:b].mean())) for a, b in zip(starts, ends)]})

    return (returns.where(F.col("ret").isNotNull()).select("symbol", "date", "ret").groupBy("symbol")
            .applyInArrow(cut, "symbol string, span int, first_date date, last_date date, returns long, volatility double"))


def recoveries(close: np.ndarray, min_falls: int) -> list[tuple[int, int, int]]:
    """Start, low and recovery of each run of falls that a later close makes up for.

    One pass over the closes: runs that wait for recovery lie on a stack, the one with the
    lowest start on top, since a run that starts higher recovers no earlier.
    """
    close, found, waiting, start = close.tolist(), [], [], 0
    for at in range(1, len(close)):
        if close[at] < close[at - 1]:
            continue
        if at - 1 - start >= min_falls:
            insort(waiting, (start, at - 1), key=lambda run: -close[run[0]])
        while waiting and close[at] > close[waiting[-1][0]]:
            found.append((*waiting.pop(), at))
        start = at
    return sorted(found)


def decline_recoveries(bars: DataFrame, min_falls: int = 3) -> DataFrame:
    """Every decline of at least ``min_falls`` falling bars in a row that a later close rose above the start of.

    Bars without a close are left out.  Each decline is judged on its own, so matches may overlap.
    """
    def match(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        runs = np.array(recoveries(rows["close"].to_numpy(), min_falls), np.int64).reshape(-1, 3)
        start, low, end = (rows.take(pa.array(runs[:, k])) for k in range(3))
        return pa.table({
            "symbol": start["symbol"], "start_date": start["date"], "start_close": start["close"], "low_date": low["date"],
            "low_close": low["close"], "falls": pa.array(runs[:, 1] - runs[:, 0]), "recovery_date": end["date"],
            "recovery_close": end["close"], "bars_to_recover": pa.array(runs[:, 2] - runs[:, 1])})

    return (bars.where(F.col("close").isNotNull()).select("symbol", "date", "close").groupBy("symbol").applyInArrow(
        match, "symbol string, start_date date, start_close double, low_date date, low_close double, falls long, "
               "recovery_date date, recovery_close double, bars_to_recover long"))

"""The most similar price histories, by an index that rules most comparisons out.

Every symbol's latest returns are standardised to a point; similar shapes are near
points.  A fixed number of pivots divides the points into cells.  A point's nearest
neighbours in its own cell bound how far away its true neighbours can be, and the
triangle inequality then rules out every cell that lies farther off.  What remains is
compared exactly, again only where a lower bound from a few coordinates allows it.

Cells are dealt out in parts of bounded size, and each part answers with at most ``k``
neighbours per point, so no cell has to fit one task, however many points share a shape.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import run_dir

PIVOTS = 64
PART_ROWS = 2_000
# Coordinates of the rotated points that the first lower bound looks at.
COARSE = 12
SLACK = 1e-9


def standard_series(returns: DataFrame, length: int = 60) -> DataFrame:
    """``symbol, point``: the latest ``length`` non-null returns in date order, with mean 0 and deviation 1.

    Symbols with fewer returns, or with equal ones only, have no row.
    """
    latest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    series = (returns.where(F.col("ret").isNotNull()).select("symbol", "date", "ret", latest.alias("place")).where(F.col("place") <= length)
              .groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("date", "ret"))).alias("rows"))
              .where(F.size("rows") == length).select("symbol", F.col("rows.ret").alias("rets"))
              .where(F.array_min("rets") < F.array_max("rets")))

    def standardise(batches):
        for batch in batches:
            values = batch["rets"].flatten().to_numpy().reshape(-1, length)
            centred = values - values.mean(axis=1, keepdims=True)
            points = centred / np.sqrt((centred ** 2).mean(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([batch["symbol"], pa.array(list(points), pa.list_(pa.float64()))], ["symbol", "point"])

    return series.mapInArrow(standardise, "symbol string, point array<double>")


def _matrix(points: pa.ChunkedArray, length: int) -> np.ndarray:
    return points.combine_chunks().flatten().to_numpy().reshape(-1, length)


def _search(k: int, length: int):
    """For the points that ask a part of a cell: their ``k`` nearest other members within their limits."""
    angles = np.pi * (np.arange(length) + 0.5)[:, None] * np.arange(1, COARSE + 1)[None, :] / length
    waves = np.cos(angles) * np.sqrt(2 / length)  # orthonormal, so that distances never grow under them

    def search(asking: pa.Table, members: pa.Table) -> pa.Table:
        symbols, neighbours, distances = [], [], []
        if len(asking) and len(members):
            own, others = _matrix(asking["point"], length), _matrix(members["member_point"], length)
            names, coarse = np.array(members["member"].to_pylist(), object), others @ waves
            for symbol, point, limit in zip(asking["symbol"].to_pylist(), own, asking["reach"].to_numpy()):
                bound = np.sqrt(((coarse - point @ waves) ** 2).sum(axis=1))
                near = np.flatnonzero((bound <= limit + SLACK) & (names != symbol))
                exact = np.sqrt(((others[near] - point) ** 2).sum(axis=1))
                for distance, name in sorted(zip(exact.tolist(), names[near]))[:k]:
                    symbols.append(symbol)
                    neighbours.append(name)
                    distances.append(distance)
        return pa.table({"symbol": pa.array(symbols, pa.string()), "neighbour": pa.array(neighbours, pa.string()),
                         "distance": pa.array(distances, pa.float64())})

    return search


def most_similar(series: DataFrame, k: int = 5, length: int = 60, pivots: int = PIVOTS) -> DataFrame:
    """``symbol, rank, neighbour, distance``: each point's ``k`` nearest others; ties go by the neighbour's name."""
    spark, folder = series.sparkSession, run_dir(series.sparkSession, "similar")
    series.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    chosen = points.orderBy(F.xxhash64("symbol"), "symbol").limit(pivots).toPandas()  # a fixed number of points
    if chosen.empty:
        return spark.createDataFrame([], "symbol string, rank int, neighbour string, distance double")
    centres = np.stack(chosen["point"])

    def measure(batches):
        for batch in batches:
            own = batch["point"].flatten().to_numpy().reshape(-1, length)
            away = np.stack([np.sqrt(((own - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)
            yield pa.RecordBatch.from_arrays([batch["symbol"], batch["point"], pa.array(away.argmin(axis=1).astype(np.int32)),
                                              pa.array(list(away), pa.list_(pa.float64()))], ["symbol", "point", "cell", "away"])

    (points.mapInArrow(measure, "symbol string, point array<double>, cell int, away array<double>").write.parquet(f"{folder}/cells"))
    placed = spark.read.parquet(f"{folder}/cells")
    # One row per pivot: members, the parts they are dealt to, and the cell's radius.
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"),
                                       F.max(F.get("away", F.col("cell"))).alias("radius"))
    members = (placed.join(F.broadcast(cells), "cell")
               .select("cell", F.pmod(F.xxhash64("symbol"), F.col("parts")).cast("int").alias("part"),
                       F.col("symbol").alias("member"), F.col("point").alias("member_point")))

    def ask(questions: DataFrame) -> DataFrame:
        """Best answers to ``symbol, point, reach, cell, parts``, each of which goes to all parts of its cell."""
        dealt = questions.select("symbol", "point", "reach", F.col("cell").alias("at"),
                                 F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("at_part"))
        found = (dealt.groupBy("at", "at_part").cogroup(members.groupBy("cell", "part"))
                 .applyInArrow(_search(k, length), "symbol string, neighbour string, distance double"))
        return found

    def best(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("symbol").orderBy("distance", "neighbour"))
        return found.select("symbol", place.alias("rank"), "neighbour", "distance").where(F.col("rank") <= k)

    everywhere = F.lit(float("inf"))
    ask(placed.join(F.broadcast(cells), "cell").withColumn("reach", everywhere)).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")
    reach = best(own).groupBy("symbol").agg(F.count("*").alias("found"), F.max("distance").alias("reach"))
    limited = placed.join(reach, "symbol", "left").withColumn("reach", F.when(F.col("found") == k, F.col("reach")).otherwise(everywhere))
    others = (limited.select("symbol", "point", "reach", F.col("cell").alias("home"), F.posexplode("away").alias("cell", "off"))
              .join(F.broadcast(cells), "cell")
              .where((F.col("cell") != F.col("home")) & (F.col("off") - F.col("radius") <= F.col("reach") + SLACK)))
    return best(own.unionByName(ask(others)))

"""Look at and correct the published fact table: preview of a full refresh, one spelling per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.keys import surrogate_key
from tickerlake.operators.dedup import greatest_row
from tickerlake.operators.quality import normalized_symbol
from tickerlake.operators.staging import FACT_COLUMNS
from tickerlake.plans import fact
from tickerlake.sources import tables


def refresh_preview(published: DataFrame, refreshed: DataFrame) -> DataFrame:
    """What replacing ``published`` by ``refreshed`` would change, one row per ``stock_id`` whose rows differ.

    Rows are compared over all columns with their number of copies; NULL equals NULL.
    ``changed_columns`` lists the columns whose distinct values differ; it is empty if only
    copies do, or if the key is on one side only.  Rows are counted before anything is grouped
    by key, so a key written a million times costs one row per distinct content.
    """
    sides = (published.select(*FACT_COLUMNS, F.lit(1).alias("before"), F.lit(0).alias("after"))
             .unionByName(refreshed.select(*FACT_COLUMNS, F.lit(0).alias("before"), F.lit(1).alias("after"))))
    contents = sides.groupBy(*FACT_COLUMNS).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    keys = (contents.groupBy("stock_id")
            .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
                 F.bool_or(F.col("before") != F.col("after")).alias("differs"))
            .where("differs"))
    # One grouping per column: the values that only one side of a changed key has.
    columns = [c for c in FACT_COLUMNS if c != "stock_id"]
    altered = contents.join(keys.where("rows_before > 0 and rows_after > 0"), "stock_id", "left_semi")
    values = (altered.groupingSets([["stock_id", c] for c in columns], "stock_id", *columns)
              .agg(F.array(*[F.grouping(c) for c in columns]).alias("left_out"),
                   (F.max("before") > 0).alias("was"), (F.max("after") > 0).alias("will_be"))
              .where("was != will_be"))
    places = F.array_sort(F.collect_set(F.array_position("left_out", F.lit(0).cast("tinyint"))))
    names = F.array(*map(F.lit, columns))
    changed = (values.groupBy("stock_id").agg(places.alias("places"))
               .select("stock_id", F.transform("places", lambda at: F.element_at(names, at.cast("int"))).alias("changed_columns")))
    status = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return (keys.join(changed, "stock_id", "left")
            .select("stock_id", status.alias("status"), "rows_before", "rows_after",
                    F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns")))


def respell(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every row the trimmed, upper-case spelling of its symbol; returns the rows that stay and those that go.

    Rows spelled so from the start all stay.  A respelled row goes if one of them has its symbol
    and day; of several others for a symbol and day the one with the greatest volume, then
    close, then remaining columns stays.  Undated rows stay.  Those that go keep their old
    symbol in ``spelling``.
    """
    other = F.col("symbol") != normalized_symbol("symbol")
    right = rows.where(F.col("symbol").isNull() | ~other)
    respelled = (rows.where(other).withColumn("spelling", F.col("symbol")).withColumn("symbol", normalized_symbol("symbol"))
                 .withColumn("stock_id", surrogate_key("symbol", "date")))
    free = respelled.where("date is not null").join(right.select("symbol", "date"), ["symbol", "date"], "left_anti")
    kept = (greatest_row(free.select(*respelled.columns), ["symbol", "date"], first=["volume", "close"])
            .unionByName(respelled.where("date is null")))
    return right.unionByName(kept.drop("spelling")), respelled.exceptAll(kept.select(*respelled.columns))


def repair_spellings(spark: SparkSession, target_path: str, quarantine_path: str) -> None:
    """Respell the fact table's symbols in place, rewriting only the days that hold another spelling.

    Dropped rows go to a folder of ``quarantine_path`` named by the write that drops them, so a
    run repeated after a stop writes the same folder again.  Without other spellings nothing is written.
    """
    fact.finish(spark, target_path)
    table = tables.read_path(spark, target_path, schemas.FACT_STOCKS)
    found = table.where(F.col("symbol") != normalized_symbol("symbol")).select("date").distinct()
    days = [r.date for r in found.collect()]  # bounded by the calendar
    if not days:
        return
    kept, dropped = respell(fact.on_days(table, days))
    latest = fact.last_run(spark, target_path)
    tables.replace(dropped, f"{quarantine_path.rstrip('/')}/write={latest.seq + 1 if latest else 0}")
    fact.stage(kept, target_path, "merge")
    fact.finish(spark, target_path)

"""The daily price fact table: full build, incremental load, upsert and their diagnostics.

The fact table is ``stock_id`` plus the 14 bar columns, stored as Parquet with one
partition folder per ``date``.  Its source is the bag union of the historical
and daily staging views; nothing is deduplicated (a bar present in both feeds,
or loaded twice, appears twice with the same ``stock_id``).

Incremental loads follow a high-water mark: only source bars strictly later than
the table's greatest date are appended.  Those bars all land in day partitions
later than the mark, which do not exist yet, so the write replaces exactly those
partitions (dynamic partition overwrite).  Every write is staged under
``<table>_state`` first; the next run finishes one that was stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.dedup import desc_nulls_low, top_one
from tickerlake.operators.staging import FACT_COLUMNS, stg_daily, stg_historical
from tickerlake.sources import tables


def fact_source(historical: DataFrame, daily: DataFrame) -> DataFrame:
    """The bag union of both feeds' staging rows (stock_id + 14 columns)."""
    return stg_historical(historical).unionByName(stg_daily(daily))


def fact_source_tagged(historical: DataFrame, daily: DataFrame) -> DataFrame:
    """The fact source with a leading ``feed`` column ('historical' or 'daily')."""
    return (stg_historical(historical).select(F.lit("historical").alias("feed"), "*")
            .unionByName(stg_daily(daily).select(F.lit("daily").alias("feed"), "*")))


def mark_of(fact: DataFrame) -> Column:
    """The high-water mark as a scalar subquery: the greatest non-null date (NULL if none)."""
    return fact.agg(F.max("date")).scalar()


def after_mark(source: DataFrame, mark: Column | dt.date | None) -> DataFrame:
    """Source rows an incremental load takes: strictly later than the mark, or all when it is NULL."""
    if mark is None:
        return source
    m = mark if isinstance(mark, Column) else F.lit(mark)
    return source.where(m.isNull() | (F.col("date") > m))


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: ``mark`` (greatest non-null date, NULL if none) and ``rows`` (all rows)."""
    return fact.agg(F.max("date").alias("mark"), F.count(F.lit(1)).alias("rows"))


def late_rows(source_tagged: DataFrame, fact: DataFrame) -> DataFrame:
    """Source rows an incremental load drops: NULL date, or not later than the mark.

    When the target has no dated row the mark is NULL and nothing is dropped.
    """
    mark = mark_of(fact)
    reason = (F.when(F.col("date").isNull(), F.lit("null_date"))
              .when(F.col("date") <= mark, F.lit("not_after_mark")))
    cols = [c for c in source_tagged.columns if c != "feed"]
    return (source_tagged.where(mark.isNotNull())
            .select("feed", reason.alias("reason"), *cols)
            .where(F.col("reason").isNotNull()))


def duplicate_keys(source_tagged: DataFrame) -> DataFrame:
    """``stock_id`` values held by two or more rows of a full build, with per-feed counts."""
    return (source_tagged.groupBy("stock_id")
            .agg(F.min("symbol").alias("symbol"), F.min("date").alias("date"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_if(F.col("feed") == "historical").alias("in_historical"),
                 F.count_if(F.col("feed") == "daily").alias("in_daily"),
                 F.count_distinct("close").alias("distinct_closes"))
            .where(F.col("copies") >= 2))


# --- writes ------------------------------------------------------------------------
#
# Replacing partitions deletes their files before the new ones are in place.  Every
# write therefore keeps its rows in a staged copy first and notes the run; a run that
# finds an unfinished one repeats the replacement from that copy.

RUN_SCHEMA = schemas.ddl("seq BIGINT, kind STRING, mark DATE, status STRING")


def _state_path(target_path: str, name: str) -> str:
    # Beside the table, since a full replacement clears the table's own folder.
    return f"{target_path.rstrip('/')}_state/{name}"


def last_run(spark: SparkSession, target_path: str) -> Row | None:
    """The table's latest noted write: ``seq, kind, mark, status``."""
    notes = []
    for slot in ("0", "1"):
        path = _state_path(target_path, slot)
        if tables.path_exists(spark, path, RUN_SCHEMA):
            notes += tables.read_path(spark, path, RUN_SCHEMA).collect()
    return max(notes, key=lambda note: note.seq, default=None)


def _note(spark: SparkSession, target_path: str, kind: str, mark: dt.date | None, status: str) -> None:
    # Notes alternate between two slots, so the one before stays readable while this one is written.
    latest = last_run(spark, target_path)
    seq = latest.seq + 1 if latest else 0
    tables.replace(spark.createDataFrame([(seq, kind, mark, status)], RUN_SCHEMA).coalesce(1), _state_path(target_path, str(seq % 2)))


def stage(rows: DataFrame, target_path: str, kind: str, mark: dt.date | None = None) -> None:
    """Write the rows of a coming replacement and note it as open.

    ``kind`` is 'table' (replace everything), 'load' or 'merge' (replace the days of the rows).
    """
    tables.replace(rows.select(*FACT_COLUMNS), _state_path(target_path, "staged"))
    _note(rows.sparkSession, target_path, kind, mark, "staged")


def finish(spark: SparkSession, target_path: str) -> Row | None:
    """Carry out the staged replacement, if one is open, and return its note.  Repeating it changes nothing."""
    run = last_run(spark, target_path)
    if run is None or run.status == "finished":
        return None
    rows = tables.read_path(spark, _state_path(target_path, "staged"), schemas.FACT_STOCKS)
    write = tables.replace_partitioned if run.kind == "table" else tables.overwrite_partitions
    write(rows, target_path)
    _note(spark, target_path, run.kind, run.mark, "finished")
    return run


def build(source: DataFrame, target_path: str) -> None:
    """First build or full refresh: replace the table with the whole source, one folder per day."""
    finish(source.sparkSession, target_path)  # its staged copy is about to be replaced
    stage(source, target_path, "table")
    finish(source.sparkSession, target_path)


def load_incremental(spark: SparkSession, source: DataFrame, target_path: str,
                     take: Callable[[DataFrame, dt.date | None], DataFrame] = after_mark) -> dt.date | None:
    """Append the source bars strictly later than the table's mark; returns the mark used.

    A stopped write is finished first.  Without a table this is a full build.
    Otherwise the mark is the greatest non-null date now in the table, and only day
    partitions later than the mark are written; existing days stay untouched.  ``take``
    picks the rows to load from the source and the mark.
    """
    stopped = finish(spark, target_path)
    if stopped is not None and stopped.kind == "load" and stopped.mark is None:
        return None  # that load took every source row, undated ones too, which no mark would keep out now
    if not tables.path_exists(spark, target_path, schemas.FACT_STOCKS):
        build(take(source, None), target_path)
        return None
    target = tables.read_path(spark, target_path, schemas.FACT_STOCKS)
    mark = target.agg(F.max("date")).first()[0]
    new_rows = take(source, mark).select(*FACT_COLUMNS)
    if mark is None:
        # Without a mark every source row loads, NULL dates included; keep the table's own
        # undated rows in the one partition that both may share.
        new_rows = new_rows.unionByName(target.where(F.col("date").isNull()))
    stage(new_rows, target_path, "load", mark)
    finish(spark, target_path)
    return mark


class UpsertConflict(ValueError):
    """Several source rows match one target key; the merge is refused and nothing is written."""


def upsert_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` into ``target`` by ``stock_id`` (no date filter, never deletes).

    Target rows without a source match stay; each matched target row (repeats
    included) is replaced by its source row; unmatched source rows are inserted.
    """
    src = source.select(*FACT_COLUMNS)
    kept = target.join(src.select("stock_id"), "stock_id", "left_anti")
    replaced_or_new = src.join(target.select("stock_id"), "stock_id", "left")
    return kept.unionByName(replaced_or_new).select(*FACT_COLUMNS)


def conflicting_keys(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target keys matched by two or more source rows."""
    multi = source.groupBy("stock_id").count().where(F.col("count") >= 2).select("stock_id")
    return multi.join(target.select("stock_id").distinct(), "stock_id", "left_semi")


def settle_keys(source_tagged: DataFrame) -> DataFrame:
    """One source row per ``stock_id``: the daily feed's before the historical one's, then the greatest close,
    then the greatest on the remaining columns in table order (NULL lowest)."""
    rest = [c for c in FACT_COLUMNS if c not in ("stock_id", "close")]
    order = [F.col("feed").asc(), *desc_nulls_low(["close", *rest])]
    return top_one(source_tagged, ["stock_id"], order).select(*FACT_COLUMNS)


def on_days(table: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """The rows of the given days (None: undated rows), as a filter that prunes partitions."""
    dated = F.col("date").isin([d for d in days if d is not None])
    return table.where(dated | F.col("date").isNull() if None in days else dated)


def upsert(spark: SparkSession, source: DataFrame, target_path: str) -> None:
    """Merge the source into the table, rewriting only the day partitions the source touches.

    The key determines the day, so every target row a source key can match lies in a
    touched partition; untouched days are neither read nor written.
    """
    finish(spark, target_path)
    days = [r.date for r in source.select("date").distinct().collect()]  # bounded by the calendar
    target = on_days(tables.read_path(spark, target_path, schemas.FACT_STOCKS), days)
    bad = conflicting_keys(target, source).limit(5).collect()
    if bad:
        raise UpsertConflict(
            "several source rows match target stock_id(s) " + ", ".join(r.stock_id for r in bad)
            + "; target left unchanged")
    stage(upsert_rows(target, source), target_path, "merge")
    finish(spark, target_path)


def differing_days(target: DataFrame, source: DataFrame) -> DataFrame:
    """``date, rows_before, rows_after`` of the days whose row counts differ; undated rows are one day."""
    counts = (target.select("date", F.lit(1).alias("before"), F.lit(0).alias("after"))
              .unionByName(source.select("date", F.lit(0).alias("before"), F.lit(1).alias("after")))
              .groupBy("date").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")))
    return counts.where("rows_before != rows_after")


def repair(spark: SparkSession, source: DataFrame, target_path: str) -> list[Row]:
    """Rebuild the days whose row count differs from the source; returns them with both counts.

    Days with equal counts are not written, so corrections made there by hand stay.
    """
    finish(spark, target_path)
    target = tables.read_path(spark, target_path, schemas.FACT_STOCKS)
    report = differing_days(target, source).orderBy("date").collect()  # bounded by the calendar
    if any(r.rows_after for r in report):
        stage(on_days(source, [r.date for r in report]), target_path, "merge")
        finish(spark, target_path)
    for day in report:
        if not day.rows_after:
            tables.empty_partition(target.drop("date"), target_path, "date", day.date)
    return report

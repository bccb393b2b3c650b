"""The daily flow and its replay over many load dates.

``run_daily`` is the scheduled run: all four feeds are ingested into the raw
tables, the new quotes are bridged to daily bars, both dimensions are rebuilt
and the fact table is loaded incrementally.  A failed batch adds nothing and is
reported, but does not stop the run.

``replay_loads`` replays the schedule for every load date in order: each day
ingests that day's history and quote batches and runs an incremental fact load.
The mark seen by day ``d`` is the greater of the starting mark and every earlier
day's newest source date, so the day-by-day loads are evaluated as one
set-based job: a running maximum over the (small) per-day summary, an equi-join
of each source row to its day's mark, and a single write of the new days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.operators.staging import FACT_COLUMNS, quotes_to_daily_bars, stg_daily, stg_historical
from tickerlake.plans import dims, fact, ingest
from tickerlake.sources import landed as landed_src
from tickerlake.sources import tables

RAW_TABLES = ["historical_data", "daily_quotes", "daily_data", "company_info_data", "news_data"]
REPORTED_TABLES = RAW_TABLES + ["dim_company", "dim_news", "fact_stocks"]


def run_daily(spark: SparkSession, landed_root: str, warehouse: str, work_dir: str) -> DataFrame:
    """Run the whole daily flow against the tables under ``warehouse``; returns row counts per table."""
    runs = []
    for feed in landed_src.FEEDS:
        landed = landed_src.read_landed(spark, tables.table_path(landed_root, f"{feed}_landed"))
        run = ingest.run_feed(spark, feed, landed, work_dir)
        ingest.append_feed(run, warehouse)
        runs.append(run)
    quotes = next(r for r in runs if r.feed == "quote").rows
    tables.append(quotes_to_daily_bars(quotes), tables.table_path(warehouse, "daily_data"))

    def raw(name: str) -> DataFrame:
        return tables.read_table(spark, warehouse, name)

    dims.build_dim_company(raw("company_info_data"), tables.table_path(warehouse, "dim_company"))
    dims.build_dim_news(raw("news_data"), tables.table_path(warehouse, "dim_news"))
    fact.load_incremental(spark, fact.fact_source(raw("historical_data"), raw("daily_data")),
                          tables.table_path(warehouse, "fact_stocks"))
    counts = [(name, tables.read_table(spark, warehouse, name).count()) for name in REPORTED_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def day_sources(spark: SparkSession, history_landed: DataFrame, quote_landed: DataFrame,
                work_dir: str) -> DataFrame:
    """Fact-shaped rows of every day's loaded history and bridged quote batches, led by ``load_date``."""
    hist = ingest.run_feed(spark, "history", history_landed, work_dir).rows_with("load_date")
    quotes = ingest.run_feed(spark, "quote", quote_landed, work_dir).rows_with("load_date")
    daily = quotes_to_daily_bars(quotes, keep=["load_date"])
    return (stg_historical(hist, keep=["load_date"])
            .unionByName(stg_daily(daily, keep=["load_date"])))


def replay_rows(sources: DataFrame, start_mark: dt.date | None) -> DataFrame:
    """Rows each day's incremental load appends, evaluated for all days at once.

    ``mark(d)`` is the greatest of the starting table's newest date and the newest
    source date of every earlier day; day ``d`` appends its rows later than
    ``mark(d)``, or all of them when there is no mark yet.
    """
    per_day = sources.groupBy("load_date").agg(F.max("date").alias("day_max"))
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(start_mark).cast("date")
    marks = per_day.select("load_date", F.greatest(F.max("day_max").over(earlier), start).alias("mark"))
    return (sources.join(marks, "load_date")
            .where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
            .select(*FACT_COLUMNS))


def replay_loads(spark: SparkSession, landed_root: str, target_path: str, work_dir: str) -> None:
    """Replay the daily history and quote loads against the fact table at ``target_path``.

    The rows of all days are staged before any is put in place, so a stopped replay is finished by the next load.
    """
    sources = day_sources(
        spark,
        landed_src.read_landed(spark, tables.table_path(landed_root, "history_landed")),
        landed_src.read_landed(spark, tables.table_path(landed_root, "quote_landed")),
        work_dir)
    fact.load_incremental(spark, sources, target_path, take=replay_rows)

"""Ingestion runs: landed responses to raw tables, with a failure report and batch summary.

A run decodes every landed response once and stages the decoded responses
(verdict, failing field and typed rows) as Parquet in its work folder.  The batch
verdicts, the appended rows, the failure report and the batch summary are then
all read from that staged copy, so the JSON is parsed once however many outputs
are produced, and a lost executor only recomputes its own staged files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.dedup import greatest_row
from tickerlake.sources import landed as landed_src
from tickerlake.sources import tables

FAILURES_TABLE = "landed_failures"
BATCHES_TABLE = "ingest_batches"
SALVAGED = schemas.ddl("feed STRING, load_date DATE")

FAILURE_COLUMNS = ["feed", "response_id", "load_date", "reason", "batch_failed"]
BATCH_COLUMNS = ["feed", "load_date", "responses", "skipped", "loaded", "rows_out"]


@dataclass
class FeedRun:
    """What one feed's ingestion produced; all frames read the staged decode."""

    feed: str
    rows: DataFrame
    verdicts: DataFrame
    failures: DataFrame
    decoded: DataFrame

    def rows_with(self, *envelope: str) -> DataFrame:
        """The loaded rows with envelope columns (such as ``load_date``) carried along."""
        out_schema = schemas.TABLES[landed_src.FEED_TABLES[self.feed]]
        return landed_src.loaded_rows(self.decoded, self.verdicts, out_schema, keep=envelope)


def stage_decoded(spark: SparkSession, feed: str, landed: DataFrame, work_dir: str) -> DataFrame:
    decoded = landed_src.decode(feed, landed)
    path = f"{work_dir.rstrip('/')}/staged_{feed}"
    decoded.write.mode("overwrite").parquet(path)
    return spark.read.schema(decoded.schema).parquet(path)


def run_feed(spark: SparkSession, feed: str, landed: DataFrame, work_dir: str) -> FeedRun:
    """Decode and judge one feed's landed responses (nothing is appended yet)."""
    staged = stage_decoded(spark, feed, landed, work_dir)
    result = landed_src.result_from_decoded(feed, staged)
    return FeedRun(feed, result.rows, result.verdicts, result.failures, staged)


def append_feed(run: FeedRun, warehouse: str) -> None:
    """Append the rows of loaded batches to the feed's raw table and record the run's reports."""
    tables.append(run.rows, tables.table_path(warehouse, landed_src.FEED_TABLES[run.feed]))
    tables.append(run.failures.select(*FAILURE_COLUMNS, "bad_field"), tables.table_path(warehouse, FAILURES_TABLE))
    tables.append(run.verdicts.select(*BATCH_COLUMNS), tables.table_path(warehouse, BATCHES_TABLE))


def ingest_feed(spark: SparkSession, feed: str, landed_path: str, warehouse: str, work_dir: str,
                fmt: str = "parquet") -> FeedRun:
    """Full ingestion of one feed: scan, decode once, judge batches, append, report."""
    run = run_feed(spark, feed, landed_src.read_landed(spark, landed_path, fmt), work_dir)
    append_feed(run, warehouse)
    return run


def failure_report(decoded_runs: list[FeedRun]) -> DataFrame:
    out = None
    for run in decoded_runs:
        part = run.failures.select(*FAILURE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def batch_summary(decoded_runs: list[FeedRun]) -> DataFrame:
    out = None
    for run in decoded_runs:
        part = run.verdicts.select(*BATCH_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def salvage_feed(run: FeedRun, warehouse: str) -> DataFrame:
    """Append the usable responses of a feed's failed batches; returns one row per failed batch.

    Responses that would fail alone go to ``<raw table>_rejected``.  Batches noted in
    ``salvaged_batches`` were recovered before and are left out.
    """
    spark, noted = run.decoded.sparkSession, tables.table_path(warehouse, "salvaged_batches")
    failed = run.verdicts.where("not loaded").select("feed", "load_date")
    if tables.path_exists(spark, noted, SALVAGED):
        failed = failed.join(tables.read_path(spark, noted, SALVAGED), ["feed", "load_date"], "left_anti")
    responses = run.decoded.join(failed, ["feed", "load_date"], "left_semi")
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull() & ~F.col("skipped")
    report = responses.groupBy("feed", "load_date").agg(
        F.count("*").alias("responses"), F.count_if("skipped").alias("skipped"), F.count_if(bad).alias("failed"),
        F.sum(F.when(good, F.col("n_rows")).otherwise(0)).alias("recovered_rows")).checkpoint()
    name = landed_src.FEED_TABLES[run.feed]
    tables.append(responses.where(good).select(F.inline("rows")).select(*schemas.TABLES[name].fieldNames()),
                  tables.table_path(warehouse, name))
    tables.append(responses.where(bad).select("response_id", "load_date", "reason", "bad_field"),
                  tables.table_path(warehouse, f"{name}_rejected"))
    tables.append(report.select("feed", "load_date"), noted)
    return report


def backfill_news(spark: SparkSession, landed: DataFrame, warehouse: str, work_dir: str,
                  time_from: str = landed_src.NEWS_TIME_FROM, article_limit: int | None = None) -> DataFrame:
    """Append to ``news_data`` the landed articles that neither it nor the regular load holds; returns them.

    One row per symbol and URL is added, its latest copy.  A rerun finds all of them
    in the table and adds nothing.  Items without a readable time go to ``news_data_undated``.
    """
    target = tables.table_path(warehouse, "news_data")
    regular = landed_src.ingest("news", landed).rows
    held = tables.read_table(spark, warehouse, "news_data").unionByName(regular).select("symbol", "url").distinct()
    found = greatest_row(landed_src.readable_news(landed, time_from, article_limit), ["symbol", "url"], first=["date"]).alias("found")
    same = F.col("found.symbol").eqNullSafe(held["symbol"]) & F.col("found.url").eqNullSafe(held["url"])
    new = f"{work_dir.rstrip('/')}/news_backfill"
    tables.replace(found.join(held, same, "left_anti"), new)
    rows = tables.read_path(spark, new, schemas.NEWS_DATA)
    tables.append(rows, target)
    tables.replace(landed_src.undated_news(landed), tables.table_path(warehouse, "news_data_undated"))
    return rows

"""Streaming jobs.

* ``start_landed_ingest``: landed responses of one feed, decoded as they arrive.
  The unit of failure is one landed response: a response that fails conversion
  contributes nothing and goes to a quarantine table instead.  Each micro-batch is
  decoded once and has folders of its own, so repeating it after a stop adds nothing.
* ``start_dim_news``: the news dimension maintained from streamed news rows.
  Each micro-batch writes its latest row per (symbol, url) to a folder of its own,
  and readers take the latest row over the folders.  So a late row with an older
  load date never wins, no batch touches another's rows, and a replayed batch
  writes the same folder again.  Now and then a batch holds all rows so far, and
  readers leave out the folders before it.
* ``start_fact_high_water``: bars streamed into the fact table, each micro-batch
  appending only bars later than the table's mark (the incremental load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.operators.dedup import greatest_row
from tickerlake.operators.staging import stg_daily, stg_historical, stg_news
from tickerlake.plans import fact
from tickerlake.sources import landed as landed_src
from tickerlake.session import run_dir
from tickerlake.sources import tables

MERGE_EVERY = 100  # batches until one holds all rows so far

QUARANTINE_COLUMNS = ["feed", "response_id", "request_symbol", "load_date", "reason", "bad_field", "skipped"]


def read_stream(spark: SparkSession, path: str, schema, file_name: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``; ``file_name`` restricts it to the table of that name, one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if file_name:
        path = f"{path.rstrip('/')}/{{{file_name}}}"  # a plain path must be a folder, a pattern may also match a single file
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def write_landed_batch(landed: DataFrame, batch_id: int, feed: str, target_path: str, quarantine_path: str) -> None:
    """Decode one batch of landed responses once; store its rows, and the responses that give none.

    Both go to folders named by the batch, so a replayed batch writes the same folders again.
    """
    decoded = landed_src.decode(feed, landed).persist()
    columns = schemas.TABLES[landed_src.FEED_TABLES[feed]].fieldNames()
    tables.replace(decoded.where("reason is null").select(F.inline("rows")).select(*columns), f"{target_path.rstrip('/')}/batch={batch_id}")
    tables.replace(decoded.where("reason is not null").select(*QUARANTINE_COLUMNS), f"{quarantine_path.rstrip('/')}/batch={batch_id}")
    decoded.unpersist()


def start_landed_ingest(landed: DataFrame, feed: str, target_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load one feed's responses as they land, with a quarantine for those that fail."""
    writer = (landed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_landed_batch(df, batch_id, feed, target_path, quarantine_path)))
    return _trigger(writer, available_now).start()


# --- news dimension --------------------------------------------------------------------

NEWS_BATCHES = schemas.ddl(
    "symbol STRING, date DATE, title STRING, url STRING, time_published DATE, summary STRING, "
    "source STRING, overall_sentiment_label STRING, batch BIGINT")


def _stored_news(spark: SparkSession, dim_path: str, merge_every: int, before: int | None = None) -> DataFrame:
    """The rows of all batches that matter, optionally only of those before one."""
    stored = tables.read_path(spark, dim_path, NEWS_BATCHES)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    newest = stored.agg(F.max("batch")).first()[0] or 0
    # The newest batch may have stopped half-way; only those before it are sure to be whole.
    return stored.where(F.col("batch") >= max(0, newest - 1) // merge_every * merge_every).drop("batch")


def write_news_batch(batch: DataFrame, batch_id: int, dim_path: str, merge_every: int = MERGE_EVERY) -> None:
    """Store one batch of raw news rows in the dimension at ``dim_path``."""
    rows = batch.select(*schemas.NEWS_DATA.fieldNames())
    if batch_id and batch_id % merge_every == 0:
        rows = rows.unionByName(_stored_news(batch.sparkSession, dim_path, merge_every, before=batch_id))
    tables.replace(greatest_row(rows, ["symbol", "url"], first=["date"]), f"{dim_path.rstrip('/')}/batch={batch_id}")


def start_dim_news(news_stream: DataFrame, dim_path: str, checkpoint: str, available_now: bool = True,
                   merge_every: int = MERGE_EVERY) -> StreamingQuery:
    writer = (news_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_news_batch(df, batch_id, dim_path, merge_every)))
    return _trigger(writer, available_now).start()


def read_dim_news(spark: SparkSession, dim_path: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    return stg_news(_stored_news(spark, dim_path, merge_every)).select(*schemas.DIM_NEWS.fieldNames())


# --- articles per source and day -----------------------------------------------------------

def write_article_batch(batch: DataFrame, batch_id: int, path: str, max_delay: int) -> None:
    """Store a batch's distinct articles, and quarantine rows loaded too late or without a publication date.

    Both go to folders named by the batch, so a replayed batch writes the same folders again.
    """
    late = F.date_diff("date", "time_published") > max_delay
    reason = F.when(F.col("time_published").isNull(), "undated").when(late, "late")
    judged = batch.select(*schemas.NEWS_DATA.fieldNames(), reason.alias("reason")).persist()
    tables.replace(judged.where("reason is null").select("source", "time_published", "url").distinct(), f"{path}/articles/batch={batch_id}")
    tables.replace(judged.where("reason is not null"), f"{path}/quarantine/batch={batch_id}")
    judged.unpersist()


def start_news_windows(news_stream: DataFrame, path: str, checkpoint: str, max_delay: int = 7, available_now: bool = True) -> StreamingQuery:
    """Count articles by source and publication day as news arrives; read the counts with ``read_news_windows``.

    A row is late if it was loaded more than ``max_delay`` days after publication.  Its own two
    dates decide, so the counts don't depend on the order or the batches in which rows arrive.
    """
    writer = (news_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_article_batch(df, batch_id, path.rstrip("/"), max_delay)))
    return _trigger(writer, available_now).start()


def read_news_windows(spark: SparkSession, path: str) -> DataFrame:
    """``source, time_published, articles, late_rows`` over all batches so far; an article counts once however often it came."""
    articles = spark.read.parquet(f"{path.rstrip('/')}/articles").select("source", "time_published", "url").distinct()
    late = spark.read.parquet(f"{path.rstrip('/')}/quarantine").where("reason = 'late'")
    both = (articles.select("source", "time_published", F.lit(1).alias("articles"), F.lit(0).alias("late_rows"))
            .unionByName(late.select("source", "time_published", F.lit(0).alias("articles"), F.lit(1).alias("late_rows"))))
    return both.groupBy("source", "time_published").agg(F.sum("articles").alias("articles"), F.sum("late_rows").alias("late_rows"))


# --- fact table -----------------------------------------------------------------------------

def bar_stream(historical_stream: DataFrame, daily_stream: DataFrame) -> DataFrame:
    """Both raw bar feeds as one stream of fact-shaped rows."""
    return stg_historical(historical_stream).unionByName(stg_daily(daily_stream))


def start_fact_high_water(bars: DataFrame, target_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Each micro-batch runs the incremental load: only bars later than the current mark are appended."""
    writer = (bars.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _batch_id: fact.load_incremental(df.sparkSession, df, target_path)))
    return _trigger(writer, available_now).start()


# --- runnable jobs over a folder of tables --------------------------------------------------

def _ingest_job(spark: SparkSession, root: str, feed: str, work: str) -> DataFrame:
    name = landed_src.FEED_TABLES[feed]
    landed = read_stream(spark, root, schemas.LANDED, file_name=f"{feed}_landed.parquet")
    target = tables.table_path(work, name)
    start_landed_ingest(landed, feed, target, tables.table_path(work, f"{feed}_quarantine"),
                        f"{work}/_checkpoints/{feed}").awaitTermination()
    return tables.read_path(spark, target, schemas.TABLES[name])


def stream_ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed history responses into ``historical_data`` until all landed files are processed."""
    return _ingest_job(spark, root, "history", run_dir(spark, "stream_history"))


def stream_ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_job(spark, root, "quote", run_dir(spark, "stream_quotes"))


def stream_ingest_overviews(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_job(spark, root, "overview", run_dir(spark, "stream_overviews"))


def stream_ingest_news(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_job(spark, root, "news", run_dir(spark, "stream_news"))


def stream_dim_news_latest(spark: SparkSession, root: str) -> DataFrame:
    """Maintain ``dim_news`` from ``news_data`` read as a stream."""
    work = run_dir(spark, "stream_dim_news")
    dim = tables.table_path(work, "dim_news")
    start_dim_news(read_stream(spark, root, schemas.NEWS_DATA, file_name="news_data.parquet"),
                   dim, f"{work}/_checkpoints/dim_news").awaitTermination()
    return read_dim_news(spark, dim)


def late_news_windows(spark: SparkSession, root: str) -> DataFrame:
    """Articles and late rows by source and publication day, from ``news_data`` read as a stream."""
    work = run_dir(spark, "stream_news_windows")
    start_news_windows(read_stream(spark, root, schemas.NEWS_DATA, file_name="news_data.parquet"),
                       f"{work}/windows", f"{work}/_checkpoints/windows").awaitTermination()
    return read_news_windows(spark, f"{work}/windows")

"""Streaming loaders and the streaming news dimension."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force_loaders as bf
from tests.oracle import assert_same, read_sql, rows_of
from tickerlake import schemas
from tickerlake.sources import tables
from tickerlake.streaming import jobs as stream_jobs

STREAM_JOBS = {"history": stream_jobs.stream_ingest_history, "quote": stream_jobs.stream_ingest_quotes,
               "overview": stream_jobs.stream_ingest_overviews, "news": stream_jobs.stream_ingest_news}


def _row_level(feed: str, landed: pd.DataFrame) -> list:
    out = []
    for r in landed.itertuples(index=False):
        reason, _skipped, rows = bf.decode(feed, r)
        if reason is None:
            out.extend(rows)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("feed", list(STREAM_JOBS))
def test_stream_ingest_is_row_level(spark, data_root, feed, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = STREAM_JOBS[feed](spark, data_dir).toPandas()
    want = _row_level(feed, pd.read_parquet(os.path.join(data_dir, f"{feed}_landed.parquet")))
    assert rows_of(got) == rows_of(pd.DataFrame(want, columns=got.columns))


def _as_folder(data_root, root, name):
    """A table of the odd set as a folder of two part files under ``root``."""
    table = pq.read_table(os.path.join(data_root, "odd", f"{name}.parquet"))
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    for part, rows in enumerate((table.slice(0, len(table) // 2), table.slice(len(table) // 2))):
        pq.write_table(rows, os.path.join(root, f"{name}.parquet", f"part-{part}.parquet"))


@pytest.mark.parametrize("feed", ["history", "quote", "overview", "news"])
def test_stream_ingest_reads_a_folder_of_part_files(spark, data_root, tmp_path, feed):
    _as_folder(data_root, str(tmp_path), f"{feed}_landed")
    got = STREAM_JOBS[feed](spark, str(tmp_path)).toPandas()
    want = _row_level(feed, pd.read_parquet(os.path.join(data_root, "odd", f"{feed}_landed.parquet")))
    assert want and rows_of(got) == rows_of(pd.DataFrame(want, columns=got.columns))


def test_stream_restart_neither_loses_nor_repeats(spark, data_root):
    table = pq.read_table(os.path.join(data_root, "odd", "history_landed.parquet"))
    landed = table.to_pandas()
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = len(landed) // 2
    target, quarantine, ckpt = (os.path.join(work, n) for n in ("rows", "quarantine", "ckpt"))

    def run():
        stream = stream_jobs.read_stream(spark, landing, schemas.LANDED, max_files_per_trigger=1)
        stream_jobs.start_landed_ingest(stream, "history", target, quarantine, ckpt).awaitTermination()

    pq.write_table(table.slice(0, half), os.path.join(landing, "part-1.parquet"))
    run()
    run()  # a restart with nothing new adds nothing
    pq.write_table(table.slice(half), os.path.join(landing, "part-2.parquet"))
    run()
    got = tables.read_path(spark, target, schemas.HISTORICAL_DATA).toPandas()
    want = _row_level("history", landed)
    assert rows_of(got) == rows_of(pd.DataFrame(want, columns=got.columns))
    rejected = spark.read.parquet(quarantine).select("response_id").toPandas()["response_id"]
    assert sorted(rejected) == sorted(r.response_id for r in landed.itertuples(index=False) if bf.decode("history", r)[0] is not None)
    for batch in (0, 0):  # a batch repeated after a stop replaces its own folders
        first = spark.createDataFrame(landed[:half], schemas.LANDED)
        stream_jobs.write_landed_batch(first, batch, "history", target, quarantine)
    assert rows_of(tables.read_path(spark, target, schemas.HISTORICAL_DATA).toPandas()) == rows_of(got)
    shutil.rmtree(work)


def test_replayed_news_batches_change_nothing(spark):
    """A batch written again after a stop replaces its own folder only (articles made up for the test)."""
    dim = tempfile.mkdtemp(prefix="stream-dim-") + "/dim"
    rows = [[("AAA", day, f"t{day}", url, None, None, None, None) for url in urls] for day, urls in ((3, "ab"), (1, "bc"), (2, "c"), (4, "d"))]

    def write(batch):
        df = spark.createDataFrame(rows[batch], "symbol string, date int, title string, url string, time_published date, summary string, source string, "
                                                "overall_sentiment_label string").withColumn("date", F.date_from_unix_date("date"))
        stream_jobs.write_news_batch(df, batch, dim, merge_every=2)

    for batch in (0, 1, 1, 2, 2, 3):
        write(batch)
    got = stream_jobs.read_dim_news(spark, dim, merge_every=2).collect()
    assert sorted((r.url, r.title) for r in got) == [("a", "t3"), ("b", "t3"), ("c", "t2"), ("d", "t4")]


STREAMING = os.path.join(os.path.dirname(stream_jobs.__file__))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_news_windows_match_reference_sql(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    assert_same(stream_jobs.late_news_windows(spark, data_dir), read_sql("late_news_windows", STREAMING), data_dir)


def test_news_windows_read_a_folder_of_part_files(spark, data_root, tmp_path):
    _as_folder(data_root, str(tmp_path), "news_data")
    assert_same(stream_jobs.late_news_windows(spark, str(tmp_path)), read_sql("late_news_windows", STREAMING), os.path.join(data_root, "odd"))


def test_news_windows_survive_a_stop_and_any_split(spark, data_root, tmp_path):
    """A batch that failed after its first write runs again; order and batches of the rows change nothing."""
    data_dir = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(data_dir, "news_data.parquet"))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.makedirs(landing)

    def run():
        stream = stream_jobs.read_stream(spark, landing, schemas.NEWS_DATA, max_files_per_trigger=1)
        stream_jobs.start_news_windows(stream, out, checkpoint).awaitTermination()

    parts = [table.slice(900), table.slice(100, 800), table.slice(0, 100)]
    pq.write_table(parts[0], f"{landing}/part-0.parquet")
    run()
    pq.write_table(parts[1], f"{landing}/part-1.parquet")
    replace, calls = tables.replace, []

    def stop_at_second(df, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(df, path)

    tables.replace = stop_at_second
    try:
        with pytest.raises(Exception, match="stopped"):
            run()
    finally:
        tables.replace = replace
    pq.write_table(parts[2], f"{landing}/part-2.parquet")
    run()
    run()
    assert_same(stream_jobs.read_news_windows(spark, out), read_sql("late_news_windows", STREAMING), data_dir)
    kept_back = spark.read.parquet(f"{out}/quarantine").groupBy("reason").count().collect()
    undated = sum(d is None for d in table["time_published"].to_pylist())
    assert dict(map(tuple, kept_back)).get("undated", 0) == undated

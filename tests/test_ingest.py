"""The four landed-feed loaders, the failure report and the batch summary against plain-Python loaders."""

import os

import pandas as pd
import pytest

from tests import brute_force_loaders as bf
from tests.oracle import rows_of
from tickerlake.plans import jobs

FEED_JOBS = {"history": jobs.ingest_history, "quote": jobs.ingest_quotes,
             "overview": jobs.ingest_overviews, "news": jobs.ingest_news}
DATASETS = ["sf0.001", "sf0.01", "odd"]


def _landed(data_dir: str, feed: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{feed}_landed.parquet"))


def _dir(data_root: str, dataset: str) -> str:
    return os.path.join(data_root, dataset)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("feed", list(FEED_JOBS))
def test_loader_rows(spark, data_root, feed, dataset):
    data_dir = _dir(data_root, dataset)
    got = FEED_JOBS[feed](spark, data_dir).toPandas()
    want, _, _ = bf.load(feed, _landed(data_dir, feed))
    assert rows_of(got) == rows_of(pd.DataFrame(want, columns=got.columns) if want else got.iloc[0:0])


@pytest.mark.parametrize("dataset", DATASETS)
def test_failure_report(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    got = jobs.landed_failure_report(spark, data_dir).toPandas()
    want = [f for feed in FEED_JOBS for f in bf.load(feed, _landed(data_dir, feed))[1]]
    assert rows_of(got) == rows_of(pd.DataFrame(want, columns=got.columns))


@pytest.mark.parametrize("dataset", DATASETS)
def test_batch_summary(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    got = jobs.ingest_batch_summary(spark, data_dir).toPandas()
    want = [s for feed in FEED_JOBS for s in bf.load(feed, _landed(data_dir, feed))[2]]
    assert rows_of(got) == rows_of(pd.DataFrame(want, columns=got.columns))

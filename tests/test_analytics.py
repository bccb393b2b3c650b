"""Jobs without reference SQL, checked against brute force or their stated error bounds."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.oracle import duckdb_frame, read_sql
from tickerlake.plans import jobs

DATASETS = ["sf0.001", "odd"]


def _dir(root, dataset):
    return os.path.join(root, dataset)


def _bars(data_dir):
    sql = read_sql("daily_returns").split("returns AS (")[0].rstrip().rstrip(",")
    return duckdb_frame(sql + "\nSELECT * FROM bars", data_dir)


@pytest.mark.parametrize("dataset", DATASETS)
def test_ema_matches_sequential_recursion(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    got = jobs.ema_close_20(spark, data_dir).toPandas().set_index(["symbol", "date"])["ema_20"]
    bars = _bars(data_dir).sort_values(["symbol", "date"])
    alpha = 2 / 21
    expected = {}
    for symbol, g in bars.groupby("symbol", sort=False):
        prev = None
        for d, c in zip(g["date"], g["close"]):
            if c is not None and not (isinstance(c, float) and math.isnan(c)):
                prev = c if prev is None else alpha * c + (1 - alpha) * prev
            expected[(symbol, pd.Timestamp(d).date())] = prev
    assert len(got) == len(expected)
    for (symbol, d), value in got.items():
        want = expected[(symbol, pd.Timestamp(d).date())]
        if want is None:
            assert value is None or np.isnan(value)
        else:
            assert value == pytest.approx(want, rel=1e-12)


def _components_brute(news: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in news["symbol"].dropna().unique():
        parent[s] = s
    rows = news.dropna(subset=["symbol", "url"])
    for _, g in rows.groupby("url"):
        syms = list(g["symbol"].unique())
        for other in syms[1:]:
            a, b = find(syms[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    return {s: min(members) for members in groups.values() for s in members}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    got = dict(jobs.news_co_mention_components(spark, data_dir).toPandas().itertuples(index=False, name=None))
    assert got == _components_brute(pd.read_parquet(os.path.join(data_dir, "news_data.parquet")))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    con = duckdb.connect()
    path = os.path.join(data_dir, "news_data.parquet")
    exact_days = dict(con.execute(
        f"SELECT time_published, count(DISTINCT symbol) FROM '{path}' WHERE time_published IS NOT NULL GROUP BY 1").fetchall())
    exact_src = dict(con.execute(
        f"SELECT source, count(DISTINCT url) FROM '{path}' WHERE source IS NOT NULL GROUP BY 1").fetchall())
    for job, exact in ((jobs.approx_distinct_symbols_per_day, exact_days),
                       (jobs.approx_distinct_articles_per_source, exact_src)):
        got = dict(job(spark, data_dir).toPandas().itertuples(index=False, name=None))
        assert set(got) == set(exact)
        for k, n in exact.items():
            if n < 20:
                assert got[k] == n
            else:
                assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    rets = duckdb_frame(read_sql("daily_returns"), data_dir).dropna(subset=["ret"])
    got = jobs.approx_return_quantiles(spark, data_dir).toPandas().set_index("symbol")
    assert set(got.index) == set(rets["symbol"])
    for symbol, g in rets.groupby("symbol"):
        values = np.sort(g["ret"].to_numpy())
        n = len(values)
        assert got.loc[symbol, "n"] == n
        for p, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got.loc[symbol, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)

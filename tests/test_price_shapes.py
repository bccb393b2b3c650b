"""Regimes, recoveries, similar histories, shared news and refreshed results, against plain versions.

The small series are made up for the tests.
"""

import datetime as dt
import os
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import duckdb_frame, read_sql
from tickerlake.operators import bars as bars_op
from tickerlake.operators import centrality, patterns, similar
from tickerlake.operators import timeseries as ts
from tickerlake.plans import jobs, stored

DAY = dt.date(2026, 1, 1)


def _cost(squares, ends, penalty):
    total = penalty * (len(ends) - 1)
    for a, b in zip([0, *ends], ends):
        v = max(np.mean(squares[a:b]), 1e-8)
        total += (b - a) * np.log(v) + np.sum(squares[a:b]) / v
    return total


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0.0, 1e-4, 0.01, 0.02, 0.1, 0.5]), min_size=1, max_size=13), st.integers(1, 4), st.sampled_from([0.5, 2.0, 6.0]))
def test_spans_have_the_least_cost_of_all_divisions(returns, least, penalty):
    squares, n = np.square(returns), len(returns)
    ends = patterns.even_spans(squares, least, penalty)
    assert ends[-1] == n and (n < 2 * least or min(np.diff([0, *ends])) >= least)
    divisions = [(*cuts, n) for k in range(n) for cuts in combinations(range(1, n), k) if min(np.diff([0, *cuts, n])) >= least]
    best = min((_cost(squares, d, penalty) for d in divisions), default=_cost(squares, (n,), penalty))
    assert _cost(squares, ends, penalty) == pytest.approx(best, abs=1e-6)


def test_regimes_of_a_calm_and_a_nervous_time(spark):
    rets = [0.01 * (-1) ** i for i in range(60)] + [0.08 * (-1) ** i for i in range(40)]
    rows = [("A", DAY + dt.timedelta(i), r) for i, r in enumerate(rets)] + [("B", DAY, 0.0), ("B", DAY + dt.timedelta(1), None)]
    got = patterns.volatility_regimes(spark.createDataFrame(rows, "symbol string, date date, ret double")).collect()
    turn = DAY + dt.timedelta(60)
    assert sorted((r.symbol, r.span, r.first_date, r.last_date, r.returns, round(r.volatility, 9)) for r in got) == [
        ("A", 1, DAY, turn - dt.timedelta(1), 60, 0.01), ("A", 2, turn, DAY + dt.timedelta(99), 40, 0.08), ("B", 1, DAY, DAY, 1, 0.0)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 6), max_size=30), st.integers(1, 3))
def test_recoveries_equal_a_plain_loop(closes, least):
    want, start = [], 0
    for at in range(1, len(closes) + 1):
        if at < len(closes) and closes[at] < closes[at - 1]:
            continue
        if at - 1 - start >= least:
            end = next((i for i in range(at, len(closes)) if closes[i] > closes[start]), None)
            want += [(start, at - 1, end)] if end is not None else []
        start = at
    assert patterns.recoveries(np.array(closes, float), least) == want


def test_similar_shapes_with_equal_series_and_many_parts(spark, monkeypatch):
    monkeypatch.setattr(similar, "PART_ROWS", 7)
    random = np.random.default_rng(1)
    shapes = random.normal(size=(5, 60))
    series = {f"S{i:03}": shapes[i % 5] * (i + 1) + random.normal(size=60) * (0 if i < 20 else 0.5) for i in range(80)}
    rows = [(s, DAY + dt.timedelta(k), float(x)) for s, values in series.items() for k, x in enumerate(values)]
    rows += [("flat", DAY + dt.timedelta(k), 0.01) for k in range(60)] + [("short", DAY, 0.1)]
    returns = spark.createDataFrame(rows, "symbol string, date date, ret double")
    got = similar.most_similar(similar.standard_series(returns), pivots=6).collect()
    points = {s: (v - v.mean()) / v.std() for s, v in series.items()}
    assert len(got) == 5 * len(series)
    for symbol, own in points.items():
        want = sorted(np.sqrt(((own - p) ** 2).sum()) for s, p in points.items() if s != symbol)[:5]
        assert [r.distance for r in sorted((r for r in got if r.symbol == symbol), key=lambda r: r.rank)] == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_co_mention_rank_equals_the_dense_solution(spark, data_root, dataset):
    news = pd.read_parquet(os.path.join(data_root, dataset, "news_data.parquet"))[["symbol", "url"]].drop_duplicates()
    symbols = sorted(news["symbol"].unique())
    filed = pd.crosstab(news["url"], news["symbol"])[symbols].to_numpy()
    weights = filed.T @ filed
    np.fill_diagonal(weights, 0)
    totals, n = weights.sum(axis=0), len(symbols)
    walk = np.where(totals > 0, weights / np.maximum(totals, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    got = jobs.co_mention_rank(spark, os.path.join(data_root, dataset)).toPandas().set_index("symbol").loc[symbols]
    assert got["links"].tolist() == (weights > 0).sum(axis=1).tolist()
    assert np.abs(got["score"] / want - 1).max() < 1e-6


def test_co_mention_rank_takes_no_more_steps_than_symbols(spark, tmp_path, monkeypatch):
    """Rounding must not keep the search going once the scores are exact (articles made up for the test)."""
    monkeypatch.setattr(centrality, "run_dir", lambda _spark, name: str(tmp_path / name))
    rows = [(symbol, f"u{k}") for k in range(5) for symbol in "ABC"] + [("C", "v"), ("D", "v")]
    got = {r.symbol: r for r in centrality.co_mention_rank(spark.createDataFrame(rows, "symbol string, url string")).collect()}
    assert [got[s].links for s in "ABCD"] == [2, 2, 3, 1] and abs(sum(r.score for r in got.values()) - 1) < 1e-6
    assert len(list((tmp_path / "co-mention").glob("product-*"))) <= 4


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_article_ranges_are_close_to_exact_counts(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = jobs.distinct_articles_any_range(spark, data_dir).toPandas()
    con = duckdb.connect()
    con.register("ranges", got)
    exact = con.execute(f"""SELECT urls_est, count(DISTINCT url) AS n FROM ranges
        JOIN '{data_dir}/news_data.parquet' ON date BETWEEN first_day AND last_day GROUP BY first_day, last_day, urls_est""").fetchall()
    assert len(exact) == len(got) and all(abs(est - n) <= max(1, 0.02 * n) for est, n in exact)


def test_new_load_dates_join_the_stored_sketches(spark, tmp_path):
    def news(*rows):
        return spark.createDataFrame([(DAY + dt.timedelta(d), u) for d, u in rows], "date date, url string")
    path = str(tmp_path / "sketches")
    stored.store_article_sketches(news((0, "a"), (0, "b"), (1, "a")), path)
    stored.store_article_sketches(news((0, "z"), (1, "a"), (2, "b"), (2, "c")), path, after=DAY + dt.timedelta(1))
    ranges = spark.createDataFrame([(DAY, DAY), (DAY, DAY + dt.timedelta(2)), (DAY + dt.timedelta(9),) * 2, (DAY + dt.timedelta(1), DAY)],
                                   "first_day date, last_day date")
    got = stored.articles_in_ranges(spark.read.parquet(path), ranges).collect()
    assert sorted(r.urls_est for r in got) == [0, 0, 2, 3]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_refreshed_averages_equal_a_full_rebuild(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = jobs.refresh_moving_averages(spark, data_dir).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    prior = jobs._t(spark, data_dir, "fact_stocks_prior")
    merged = jobs.fact.upsert_rows(prior, jobs.fact.settle_keys(jobs.fact_source_tagged(spark, data_dir)))
    bars = {name: bars_op.daily_bars(rows) for name, rows in (("before", prior), ("after", merged))}
    want = ts.moving_averages(bars["after"]).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns.tolist()], want, rtol=1e-12)
    series = {name: {s: list(zip(g["date"], g["close"])) for s, g in rows.select("symbol", "date", "close").orderBy("symbol", "date").toPandas().groupby("symbol")}
              for name, rows in bars.items()}
    flags = []
    for symbol, after in series["after"].items():
        before = series["before"].get(symbol, [])
        for i, (date, _) in enumerate(after):
            flags.append(str(after[max(0, i - 199):i + 1]) != str([b for b in before if b[0] <= date][-200:]))
    assert got["refreshed"].tolist() == flags


def test_refresh_writes_changed_symbols_only(spark, tmp_path):
    def bars(**closes):
        return spark.createDataFrame([(s, DAY + dt.timedelta(i), float(c)) for s, cs in closes.items() for i, c in enumerate(cs)],
                                     "symbol string, date date, close double")
    path, before, after = str(tmp_path / "averages"), bars(A=range(300), B=range(60)), bars(A=[*range(250), 1, *range(251, 300)], B=range(60))
    stored.store_averages(before, path)
    for _ in range(2):  # refreshing again changes nothing
        got = stored.refresh_averages(before, after, path)
        assert {(r.symbol, r.refreshed): r["count"] for r in got.groupBy("symbol", "refreshed").count().collect()} == {
            ("A", False): 250, ("A", True): 50, ("B", False): 60}
        want = {(r.symbol, r.date): r.sma_50 for r in ts.moving_averages(after).collect()}
        assert {(r.symbol, r.date): r.sma_50 for r in got.collect()} == want
    versions = spark.read.parquet(path).where(F.col("symbol") == "B").select("version").distinct().collect()
    assert [r.version for r in versions] == [0]

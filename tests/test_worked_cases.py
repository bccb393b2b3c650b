"""Small hand-built cases for the scalar rules, the decoders and the fact loads (all values made up)."""

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions import casts, compact_timestamp, rating_consensus, rating_sentinel, strict_double, strict_long
from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.ratings import register_rating_functions
from tickerlake.operators import graph, staging, timeseries
from tickerlake.plans import daily, fact, ingest
from tickerlake.sources import landed, tables

D = dt.date


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("AAA", D(2025, 1, 2), None), ("AAA", None, None),
                                ("AAA", D(2025, 2, 9), "https://news.example/1")], "s string, d date, u string")
    got = df.select(surrogate_key("s", "d").alias("k"), surrogate_key("s", "u", "d").alias("n")).collect()
    assert got[0].k == "44663ec1d369f237e7e58154e3ac9198"
    assert got[1].k == "46e46aafd9ec6239f9353f73faffafa7"
    assert got[2].n == "26ccdd8cb638f4eadebb4fc81a648946"


def test_ratings(spark):
    df = spark.createDataFrame([(1, 2), (0, 0), (-1, 2), (None, -1), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(rating_consensus(F.col("a"), F.col("b"))).collect()] == [3, 0, -1, -1, None]
    register_rating_functions(spark)
    df.createOrReplaceTempView("pairs")
    assert [r[0] for r in spark.sql("SELECT analyst_rating_sell(a, b) FROM pairs").collect()] == [3, 0, -1, -1, None]
    t = spark.createDataFrame([("-",), ("7",)], "t string")
    assert [r[0] for r in t.select(rating_sentinel(F.col("t"))).collect()] == [-1, 7]


def test_number_and_date_rules(spark):
    df = spark.createDataFrame([("3",), ("4.5",), ("None",), ("NaN",), (None,), ("12.9",), ("1.2E7",), ("-",)], "t string")
    doubles = [r[0] for r in df.select(strict_double(F.col("t"))).collect()]
    longs = [r[0] for r in df.select(strict_long(F.col("t"))).collect()]
    assert doubles[:5] == [3.0, 4.5, None, None, None]
    assert longs[5:] == [12, 12000000, None]
    ts = spark.createDataFrame([("20250102T235959",), ("20250230T000000",), ("20250102T2359",)], "t string")
    assert [r[0] for r in ts.select(F.to_date(compact_timestamp(F.col("t")))).collect()] == [D(2025, 1, 2), None, None]


def _landed(spark, bodies, symbol=None, day=D(2025, 2, 8)):
    rows = [(i, symbol, day, dt.datetime(2025, 2, 8, 21), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LANDED)


def _bar(day, close=10.0):
    return {"date": day, "open": 9, "high": 11, "low": 8, "close": close, "adjClose": close, "volume": 100,
            "unadjustedVolume": 100, "change": 1, "changePercent": "1.5", "vwap": 9.5, "label": "x",
            "changeOverTime": 0.01}


def test_history_items_and_empty_symbol(spark):
    body = json.dumps({"historicalStockList": [
        {"symbol": "AAA", "historical": [_bar("2025-01-02"), _bar("2025-01-03")]},
        {"symbol": "BBB", "historical": [_bar("2025-01-02")]},
        {"symbol": "CCC", "historical": []}]})
    assert landed.ingest("history", _landed(spark, [body])).rows.count() == 3


def test_empty_quote_array_and_failing_value(spark):
    assert landed.ingest("quote", _landed(spark, ["[]"])).rows.count() == 0
    bad = landed.ingest("history", _landed(spark, [json.dumps({"historicalStockList": [
        {"symbol": "AAA", "historical": [_bar("2025-01-02", close="n/a")]}]}),
        json.dumps({"historicalStockList": [{"symbol": "BBB", "historical": [_bar("2025-01-02")]}]})]))
    assert bad.rows.count() == 0
    report = bad.failures.collect()
    assert [(r.reason, r.bad_field, r.batch_failed) for r in report] == [("bad_value", "close", True)]


def test_overview_text_kept_and_skips(spark):
    # A made-up company whose text carries an apostrophe, quotes, a backslash and a newline.
    desc = 'Line one\nsays "hi" \\ back'
    ov = {"Symbol": "AAA", "AssetType": "Common Stock", "Name": "O'Neil & Co", "Description": desc,
          "MarketCapitalization": "100", "DividendPerShare": "0.5", "AnalystTargetPrice": "12",
          "AnalystRatingStrongBuy": "-", "AnalystRatingBuy": "2", "AnalystRatingHold": "3",
          "AnalystRatingSell": "0", "AnalystRatingStrongSell": "1"}
    result = landed.ingest("overview", _landed(spark, [json.dumps(ov), None, "<html>oops</html>"], symbol="AAA"))
    rows = result.rows.collect()
    assert len(rows) == 1 and rows[0].name == "O'Neil & Co" and rows[0].description == desc
    assert rows[0].analystratingstrongbuy == -1
    v = result.verdicts.collect()[0]
    assert (v.responses, v.skipped, v.loaded, v.rows_out) == (3, 2, True, 1)


def test_news_first_three_and_rate_limit_note(spark):
    items = [{"title": f"t{i}", "url": f"https://news.example/{i}", "time_published": f"2025010{i + 1}T101500",
              "summary": "s", "source": "src", "overall_sentiment_label": "Neutral"} for i in range(5)]
    items[3]["time_published"] = "bad"
    rows = landed.ingest("news", _landed(spark, [json.dumps({"feed": items})], symbol="AAA")).rows.collect()
    assert [r.title for r in rows] == ["t0", "t1", "t2"] and all(r.symbol == "AAA" for r in rows)
    note = landed.ingest("news", _landed(spark, [json.dumps({"Note": "try later"})], symbol="AAA"))
    assert note.rows.count() == 0 and note.failures.first().reason == "no_payload"


def test_quote_bridge(spark):
    q = spark.createDataFrame([("AAA", 12.0, 13.0, 10.0, D(2025, 1, 7))], "symbol string, price double, dayhigh double, daylow double, timestamp date")
    q = q.select("symbol", "price", "dayhigh", "daylow", "timestamp", F.lit(11.0).alias("open"), F.lit(5).cast("bigint").alias("volume"),
                 F.lit(1.0).alias("change"), F.lit(0.1).alias("changespercentage"))
    r = staging.quotes_to_daily_bars(q).first()
    assert (r.close, r.high, r.low, r.swap, r.date) == (12.0, 13.0, 10.0, None, D(2025, 1, 7))


def test_company_and_news_dedup(spark):
    company = spark.createDataFrame(
        [("AAA", D(2025, 2, 8), 100), ("AAA", D(2025, 2, 8), 200), ("AAA", D(2025, 2, 9), 50)],
        "symbol string, date date, marketcapitalization bigint")
    full = company.select(*[F.col(c) if c in company.columns else F.lit(None).cast(t.dataType).alias(c)
                            for c, t in zip(schemas.COMPANY_INFO_DATA.fieldNames(), schemas.COMPANY_INFO_DATA.fields)])
    got = {(r.date, r.marketcapitalization) for r in staging.stg_company(full).collect()}
    assert got == {(D(2025, 2, 8), 200), (D(2025, 2, 9), 50)}
    news = spark.createDataFrame([("AAA", D(2025, 2, 8), "u"), ("AAA", D(2025, 2, 9), "u"), ("BBB", D(2025, 2, 8), "u")],
                                 "symbol string, date date, url string")
    full_news = news.select(*[F.col(c) if c in news.columns else F.lit(None).cast(t.dataType).alias(c)
                              for c, t in zip(schemas.NEWS_DATA.fieldNames(), schemas.NEWS_DATA.fields)])
    assert {(r.symbol, r.date) for r in staging.stg_news(full_news).collect()} == {("AAA", D(2025, 2, 9)), ("BBB", D(2025, 2, 8))}


def _facts(spark, rows):
    df = spark.createDataFrame([(s, None if d is None else D(2025, 1, d), c) for s, d, c in rows],
                               "symbol string, date date, close double")
    bars = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t.dataType).alias(c)
                       for c, t in zip(schemas.HISTORICAL_DATA.fieldNames(), schemas.HISTORICAL_DATA.fields)])
    return staging.stg_historical(bars)


def _table(spark, path):
    return sorted(((r.symbol, r.date.day if r.date else None, r.close) for r in tables.read_path(spark, path, schemas.FACT_STOCKS).collect()),
                  key=lambda row: (row[0], row[1] or 99, row[2]))


@pytest.fixture
def target(spark):
    path = tempfile.mkdtemp(prefix="fact-case-") + "/fact_stocks"
    fact.build(_facts(spark, [("AAA", 2, 10.0), ("AAA", 3, 11.0)]), path)
    return path


def test_first_build_keeps_overlap(spark):
    path = tempfile.mkdtemp(prefix="fact-case-") + "/fact_stocks"
    src = _facts(spark, [("AAA", 3, 11.0)]).unionByName(_facts(spark, [("AAA", 3, 11.0)]))
    fact.build(src, path)
    ids = [r.stock_id for r in tables.read_path(spark, path, schemas.FACT_STOCKS).collect()]
    assert len(ids) == 2 and len(set(ids)) == 1


def test_new_day_then_rerun(spark, target):
    src = _facts(spark, [("AAA", 6, 12.0)])
    fact.load_incremental(spark, src, target)
    fact.load_incremental(spark, src, target)
    assert _table(spark, target) == [("AAA", 2, 10.0), ("AAA", 3, 11.0), ("AAA", 6, 12.0)]


def test_late_rows_are_dropped(spark, target):
    fact.load_incremental(spark, _facts(spark, [("AAA", 3, 99.0), ("BBB", 2, 5.0), ("AAA", None, 1.0)]), target)
    assert _table(spark, target) == [("AAA", 2, 10.0), ("AAA", 3, 11.0)]


def test_empty_target_loads_everything(spark):
    path = tempfile.mkdtemp(prefix="fact-case-") + "/fact_stocks"
    fact.build(_facts(spark, []), path)
    fact.load_incremental(spark, _facts(spark, [("AAA", 2, 10.0)]), path)
    assert _table(spark, path) == [("AAA", 2, 10.0)]


def test_upsert_cases(spark, target):
    fact.upsert(spark, _facts(spark, [("AAA", 3, 99.0), ("BBB", 2, 5.0)]), target)
    assert _table(spark, target) == [("AAA", 2, 10.0), ("AAA", 3, 99.0), ("BBB", 2, 5.0)]
    with pytest.raises(fact.UpsertConflict):
        fact.upsert(spark, _facts(spark, [("AAA", 3, 98.0), ("AAA", 3, 97.0)]), target)
    assert _table(spark, target) == [("AAA", 2, 10.0), ("AAA", 3, 99.0), ("BBB", 2, 5.0)]


def test_upsert_replaces_each_duplicate_target_row(spark):
    path = tempfile.mkdtemp(prefix="fact-case-") + "/fact_stocks"
    fact.build(_facts(spark, [("AAA", 2, 10.0), ("AAA", 3, 11.0), ("AAA", 3, 11.0)]), path)
    fact.upsert(spark, _facts(spark, [("AAA", 3, 99.0)]), path)
    assert _table(spark, path) == [("AAA", 2, 10.0), ("AAA", 3, 99.0), ("AAA", 3, 99.0)]


@pytest.mark.parametrize("kind, rows, want", [
    ("load", [("AAA", 6, 12.0), ("AAA", 7, 13.0)], [("AAA", 2, 10.0), ("AAA", 3, 11.0), ("AAA", 6, 12.0), ("AAA", 7, 13.0)]),
    ("merge", [("AAA", 3, 99.0)], [("AAA", 2, 10.0), ("AAA", 3, 99.0)]),
    ("table", [("BBB", 5, 1.0)], [("BBB", 5, 1.0)]),
])
def test_stopped_write_is_finished_by_the_next_run(spark, target, kind, rows, want):
    fact.stage(_facts(spark, rows), target, kind, D(2025, 1, 3))
    # Stopped after old files went and before all new ones came.
    tables.empty_partition(_facts(spark, []).drop("date"), target, "date", D(2025, 1, 3 if kind != "load" else 6))
    fact.load_incremental(spark, _facts(spark, [rows[-1]]), target)
    assert _table(spark, target) == want


def test_replayed_days_keep_undated_rows_and_stop_at_each_mark(spark):
    path = tempfile.mkdtemp(prefix="fact-case-") + "/fact_stocks"
    fact.build(_facts(spark, [("AAA", None, 1.0)]), path)
    days = [(5, [("AAA", 2, 10.0), ("AAA", 3, 11.0), ("BBB", None, 2.0)]), (6, [("BBB", 3, 5.0), ("AAA", 4, 12.0), ("CCC", None, 3.0)])]
    first, second = (_facts(spark, rows).withColumn("load_date", F.lit(D(2025, 2, day))) for day, rows in days)
    fact.load_incremental(spark, first.unionByName(second), path, take=daily.replay_rows)
    want = [("AAA", 2, 10.0), ("AAA", 3, 11.0), ("AAA", 4, 12.0), ("AAA", None, 1.0), ("BBB", None, 2.0)]
    assert _table(spark, path) == want
    fact.load_incremental(spark, first.unionByName(second), path, take=daily.replay_rows)
    assert _table(spark, path) == want


def test_undated_rows_load_once_after_a_stop(spark):
    path = tempfile.mkdtemp(prefix="fact-case-") + "/fact_stocks"
    fact.build(_facts(spark, [("AAA", None, 1.0)]), path)
    fact.stage(_facts(spark, [("AAA", None, 1.0), ("BBB", None, 2.0)]), path, "load")
    fact.load_incremental(spark, _facts(spark, [("BBB", None, 2.0)]), path)
    assert _table(spark, path) == [("AAA", None, 1.0), ("BBB", None, 2.0)]


def test_repair_rebuilds_only_days_with_other_counts(spark, target):
    source = _facts(spark, [("AAA", 2, 77.0), ("AAA", 4, 12.0), ("AAA", None, 5.0)])
    report = fact.repair(spark, source, target)
    assert [(r.date and r.date.day, r.rows_before, r.rows_after) for r in report] == [(None, 0, 1), (3, 1, 0), (4, 0, 1)]
    assert _table(spark, target) == [("AAA", 2, 10.0), ("AAA", 4, 12.0), ("AAA", None, 5.0)]
    assert fact.repair(spark, source, target) == []


def test_correlation_of_constant_and_disjoint_returns(spark):
    days = [(s, D(2025, 1, d), r) for d in range(1, 26) for s, r in (("A", d * 0.1), ("B", d * -0.2), ("C", 0.1))] + [("D", D(2025, 3, 1), 0.5)]
    got = timeseries.pairwise_return_correlation(spark.createDataFrame(days, "symbol string, date date, ret double"),
                                                 spark.createDataFrame([(s,) for s in "ABCDE"], "symbol string"))
    found = {(r.symbol_a, r.symbol_b): (r.n_days, r.corr and round(r.corr, 9)) for r in got.collect()}
    assert found == {("A", "B"): (25, -1.0), ("A", "C"): (25, None), ("B", "C"): (25, None),
                     ("A", "D"): (0, None), ("B", "D"): (0, None), ("C", "D"): (0, None)}


def test_news_after_the_third_is_never_read(spark):
    items = [{"title": f"t{i}", "time_published": "20250101T101500"} for i in range(3)]
    got = landed.decode_news(_landed(spark, [json.dumps({"feed": [*items, "junk"]}), json.dumps({"feed": ["junk", *items]})])).orderBy("response_id")
    assert [(r.reason, r.n_rows) for r in got.collect()] == [(None, 3), ("bad_value", 3)]


def test_salvage_takes_what_would_load_alone(spark):
    good, bad = ({"historicalStockList": [{"symbol": "AAA", "historical": [_bar("2025-01-02", close=c)]}]} for c in (10.0, "n/a"))
    work = tempfile.mkdtemp(prefix="salvage-")
    run = ingest.run_feed(spark, "history", _landed(spark, [json.dumps(b) for b in (good, bad, good)]), work)
    assert [tuple(r)[2:] for r in ingest.salvage_feed(run, work).collect()] == [(3, 0, 1, 2)]
    assert ingest.salvage_feed(run, work).count() == 0
    assert tables.read_table(spark, work, "historical_data").count() == 2


def test_bodies_must_be_one_strict_json_value(spark):
    # Bodies made up for the test: a good one, one with trailing markup, one in single quotes.
    good = '{"historicalStockList":[]}'
    got = landed.decode_history(_landed(spark, [good, good + " <html>", good.replace('"', "'")])).orderBy("response_id").collect()
    assert [r.reason for r in got] == [None, "not_json", "not_json"]


def test_number_text_is_strict_and_truncates(spark):
    df = spark.createDataFrame([("12.9999999999",), ("12d",), ("0x1p3",), ("1.5e3",), ("-7.9",)], "t string")
    got = df.select(casts.strict_long(df.t), casts.strict_double(df.t)).collect()
    assert [r[0] for r in got] == [12, None, None, 1500, -7]
    assert [r[1] for r in got] == [12.9999999999, None, None, 1500.0, -7.9]


def test_timestamps_outside_the_calendar_are_null(spark):
    df = spark.createDataFrame([(1_700_000_000,), (1_700_000_000_000,), (1_700_000_000_000_000,)], "t long")
    assert [r[0] for r in df.select(casts.epoch_seconds_to_date(df.t)).collect()] == [D(2023, 11, 14), None, None]


def test_components_of_a_long_shuffled_chain(spark):
    order = random.Random(2).sample(range(1000), 1000)
    links = graph.connected_components(spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long"))
    assert {(r.node, r.label) for r in links.collect()} == {(n, 0) for n in range(1, 1000)}

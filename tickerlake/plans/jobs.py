"""Runnable jobs over a folder of tables.

Every function here takes ``(spark, root)``, where ``root`` is the folder holding
the landed and raw tables as ``<root>/<name>.parquet``, and returns a DataFrame.
Jobs that publish a table write it to a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and return a scan of what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.ratings import register_rating_functions
from tickerlake.operators import (asof, centrality, company, dedup, graph, indicators, news, patterns, quality, sentiment_model, similar,
                                  sketches, staging)
from tickerlake.operators import bars as bars_op
from tickerlake.operators import timeseries as ts
from tickerlake.plans import dims, fact, ingest, published, revisions, stored
from tickerlake.session import run_dir
from tickerlake.sources import landed as landed_src
from tickerlake.sources import tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


# --- staging views -------------------------------------------------------------------

def stg_historical(spark: SparkSession, root: str) -> DataFrame:
    """Historical bars with ``stock_id``, published as the session view ``stg_historical``."""
    return staging.publish_view(spark, staging.stg_historical(_t(spark, root, "historical_data")), "stg_historical")


def stg_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily-feed bars in the historical shape, published as the view ``stg_daily``."""
    return staging.publish_view(spark, staging.stg_daily(_t(spark, root, "daily_data")), "stg_daily")


def stg_company(spark: SparkSession, root: str) -> DataFrame:
    """Daily company snapshots with folded ratings, published as the view ``stg_company``."""
    return staging.publish_view(spark, staging.stg_company(_t(spark, root, "company_info_data")), "stg_company")


def stg_news(spark: SparkSession, root: str) -> DataFrame:
    """Latest loaded copy of each (symbol, url), published as the view ``stg_news``."""
    return staging.publish_view(spark, staging.stg_news(_t(spark, root, "news_data")), "stg_news")


def bridge_quotes_to_daily_data(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows reshaped to daily bars and appended to a ``daily_data`` table."""
    out = tables.table_path(run_dir(spark, "bridge"), "daily_data")
    tables.append(staging.quotes_to_daily_bars(_t(spark, root, "daily_quotes")), out)
    return tables.read_path(spark, out, schemas.DAILY_DATA)


# --- dimensions and the fact table ------------------------------------------------------

def build_dim_company(spark: SparkSession, root: str) -> DataFrame:
    out = tables.table_path(run_dir(spark, "dim_company"), "dim_company")
    dims.build_dim_company(_t(spark, root, "company_info_data"), out)
    return tables.read_path(spark, out, schemas.DIM_COMPANY)


def build_dim_news(spark: SparkSession, root: str) -> DataFrame:
    out = tables.table_path(run_dir(spark, "dim_news"), "dim_news")
    dims.build_dim_news(_t(spark, root, "news_data"), out)
    return tables.read_path(spark, out, schemas.DIM_NEWS)


def fact_source(spark: SparkSession, root: str) -> DataFrame:
    return fact.fact_source(_t(spark, root, "historical_data"), _t(spark, root, "daily_data"))


def fact_source_tagged(spark: SparkSession, root: str) -> DataFrame:
    return fact.fact_source_tagged(_t(spark, root, "historical_data"), _t(spark, root, "daily_data"))


def build_fact_stocks(spark: SparkSession, root: str) -> DataFrame:
    """First build / full refresh of ``fact_stocks``, one partition folder per day."""
    out = tables.table_path(run_dir(spark, "fact_stocks"), "fact_stocks")
    fact.build(fact_source(spark, root), out)
    return tables.read_path(spark, out, schemas.FACT_STOCKS)


def fact_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return fact.high_water_mark(_t(spark, root, "fact_stocks_prior"))


def late_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Source bars an incremental load would drop, written to a quarantine table."""
    out = tables.table_path(run_dir(spark, "late_rows"), "late_rows")
    dropped = fact.late_rows(fact_source_tagged(spark, root), _t(spark, root, "fact_stocks_prior"))
    tables.append(dropped, out)
    return tables.read_path(spark, out, dropped.schema)


def fact_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return fact.duplicate_keys(fact_source_tagged(spark, root))


def preview_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every key that a full refresh would add to, remove from or alter in the published fact table."""
    return revisions.refresh_preview(_t(spark, root, "fact_stocks_stopped"), fact_source(spark, root))


# --- ingestion ------------------------------------------------------------------------

def _ingest_one(spark: SparkSession, root: str, feed: str) -> DataFrame:
    work = run_dir(spark, f"ingest_{feed}")
    ingest.ingest_feed(spark, feed, tables.table_path(root, f"{feed}_landed"), work, work)
    name = ingest.landed_src.FEED_TABLES[feed]
    out = tables.table_path(work, name)
    if not tables.path_exists(spark, out, schemas.TABLES[name]):
        return ingest.empty(spark, name)
    return tables.read_path(spark, out, schemas.TABLES[name])


def ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of every history batch that converts cleanly, appended to ``historical_data``."""
    return _ingest_one(spark, root, "history")


def ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Typed quotes of every clean quote batch, appended to ``daily_quotes``."""
    return _ingest_one(spark, root, "quote")


def ingest_overviews(spark: SparkSession, root: str) -> DataFrame:
    """One fundamentals row per usable overview response, appended to ``company_info_data``."""
    return _ingest_one(spark, root, "overview")


def ingest_news(spark: SparkSession, root: str) -> DataFrame:
    """Up to three articles per news response, appended to ``news_data``."""
    return _ingest_one(spark, root, "news")


def _decode_all(spark: SparkSession, root: str, work: str) -> list[ingest.FeedRun]:
    return [ingest.run_feed(spark, feed,
                            ingest.landed_src.read_landed(spark, tables.table_path(root, f"{feed}_landed")), work)
            for feed in ingest.landed_src.FEEDS]


def landed_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response the loaders skip or reject, with its reason, as a quarantine table."""
    work = run_dir(spark, "landed_failures")
    report = ingest.failure_report(_decode_all(spark, root, work))
    out = tables.table_path(work, ingest.FAILURES_TABLE)
    tables.append(report, out)
    return tables.read_path(spark, out, report.schema)


def ingest_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and load date: responses, skipped, loaded, rows appended; a monitoring table."""
    work = run_dir(spark, "ingest_batches")
    summary = ingest.batch_summary(_decode_all(spark, root, work))
    out = tables.table_path(work, ingest.BATCHES_TABLE)
    tables.append(summary, out)
    return tables.read_path(spark, out, summary.schema)


# --- SQL functions and restrictions ----------------------------------------------------------

def rating_functions_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register the consensus functions for SQL and apply them to every raw overview row."""
    register_rating_functions(spark)
    return spark.sql(
        """SELECT symbol, date,
                  analyst_rating_buy(analystratingstrongbuy, analystratingbuy) AS analyst_rating_buy,
                  analyst_rating_sell(analystratingstrongsell, analystratingsell) AS analyst_rating_sell
           FROM {company_info}""",
        company_info=_t(spark, root, "company_info_data"))


def watchlist_bars(spark: SparkSession, root: str) -> DataFrame:
    """Historical bars whose symbol is on any watchlist (exact text match; a semi join)."""
    listed = _t(spark, root, "watchlist").select("symbol").where(F.col("symbol").isNotNull())
    return _t(spark, root, "historical_data").join(listed, "symbol", "left_semi").select(
        *schemas.HISTORICAL_DATA.fieldNames())


# The history loader's own request window, both ends inclusive.
HISTORY_DATE_FROM = dt.date(2025, 1, 2)
HISTORY_DATE_TO = dt.date(2025, 1, 3)


def history_in_date_range(spark: SparkSession, root: str, date_from: dt.date = HISTORY_DATE_FROM,
                          date_to: dt.date = HISTORY_DATE_TO) -> DataFrame:
    """Historical bars dated within ``[date_from, date_to]``; the filter reaches the Parquet scan."""
    return _t(spark, root, "historical_data").where(F.col("date").between(F.lit(date_from), F.lit(date_to)))


# --- price analytics over the published fact table ----------------------------------------

def _bars(spark: SparkSession, root: str) -> DataFrame:
    return bars_op.daily_bars(_t(spark, root, "fact_stocks_prior"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return ts.daily_returns(_bars(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return ts.moving_averages(_bars(spark, root))


def ema_close_20(spark: SparkSession, root: str) -> DataFrame:
    return ts.ema_close(_bars(spark, root), 20)


def rolling_volatility_20d(spark: SparkSession, root: str) -> DataFrame:
    return ts.rolling_volatility(ts.daily_returns(_bars(spark, root)), 20)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return ts.max_drawdown(_bars(spark, root))


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    return ts.weekly_bars(_bars(spark, root))


def top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    return ts.top_movers(_bars(spark, root), 10)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    returns = ts.daily_returns(_bars(spark, root))
    return sketches.approx_quantiles(returns, ["symbol"], "ret", [0.05, 0.5, 0.95], ["q05", "q50", "q95"])


# The watchlist whose members are correlated pairwise.
CORE_LIST = "core"


def return_correlation_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily returns for each pair of core-watchlist symbols."""
    core = _t(spark, root, "watchlist").where(F.col("list_name") == CORE_LIST).select("symbol")
    return ts.pairwise_return_correlation(ts.daily_returns(_bars(spark, root)), core, min_days=20)


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Follow symbols grouped by their past return into the next month."""
    return ts.momentum_groups(_bars(spark, root))


def volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's returns cut into calm and nervous spans."""
    return patterns.volatility_regimes(ts.daily_returns(_bars(spark, root)))


def price_pattern_matches(spark: SparkSession, root: str) -> DataFrame:
    """Declines of three bars and more, with the bar that made up for each."""
    return patterns.decline_recoveries(_bars(spark, root))


def similar_price_histories(spark: SparkSession, root: str) -> DataFrame:
    """For each symbol, the five others whose latest 60 returns have the most similar shape."""
    return similar.most_similar(similar.standard_series(ts.daily_returns(_bars(spark, root))))


def concurrent_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Per sector, the most symbols that stood below their peak on one day."""
    return ts.concurrent_drawdowns(_bars(spark, root), latest_company_profile(spark, root))


def market_activity_cube(spark: SparkSession, root: str) -> DataFrame:
    """Trading by sector, exchange and month, with all subtotals; each bar in its company's sector of that day."""
    bars = ts.with_returns(_bars(spark, root).select("symbol", "date", "close", "volume"))
    snapshots = _snapshots(spark, root).where(F.col("date").isNotNull()).select("symbol", "date", "sector", "exchange")
    placed = asof.asof_join(bars, snapshots, "symbol", "date", "date", ["sector", "exchange"], "snapshot_date")
    return ts.activity_cube(placed.withColumn("month", F.trunc("date", "month")))


def refresh_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Store the moving averages of the prior fact table, merge both feeds into its rows, and refresh what changed."""
    path = tables.table_path(run_dir(spark, "averages"), "moving_averages")
    prior, before = _t(spark, root, "fact_stocks_prior"), _bars(spark, root)
    stored.store_averages(before, path)
    after = bars_op.daily_bars(fact.upsert_rows(prior, fact.settle_keys(fact_source_tagged(spark, root))))
    return stored.refresh_averages(before, after, path)


def fact_with_company_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each bar with the latest company snapshot dated on or before it."""
    bars = _bars(spark, root).select("symbol", "date", "close")
    snaps = staging.stg_company(_t(spark, root, "company_info_data")).where(F.col("date").isNotNull())
    snaps = snaps.select("symbol", "date", "company_id", "name", "sector", "industry", "marketcapitalization")
    return asof.asof_join(bars, snaps, "symbol", "date", "date",
                          ["company_id", "name", "sector", "industry", "marketcapitalization"], "snapshot_date"
                          ).select("symbol", "date", "close", "snapshot_date", "company_id", "name", "sector",
                                   "industry", "marketcapitalization")


def sector_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted mean return per sector and day, each symbol in its sector as of that day."""
    returns = ts.daily_returns(_bars(spark, root)).where(F.col("ret").isNotNull())
    sectors = fact_with_company_asof(spark, root).select("symbol", "date", "sector")
    return (returns.join(sectors, ["symbol", "date"]).where(F.col("sector").isNotNull())
            .groupBy("sector", "date").agg(F.count(F.lit(1)).alias("symbols"), F.avg("ret").alias("avg_return")))


def quote_indicator_check(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's 50-day average and year high beside the values recomputed from history bars."""
    hist = _t(spark, root, "historical_data").where(F.col("date").isNotNull())
    hbars = dedup.greatest_row(hist, ["symbol", "date"], first=["volume", "close"])
    return indicators.quote_indicator_check(_t(spark, root, "daily_quotes"), hbars)


# --- company analytics -----------------------------------------------------------------------

def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_company(_t(spark, root, "company_info_data"))


def latest_company_profile(spark: SparkSession, root: str) -> DataFrame:
    return company.latest_profile(_snapshots(spark, root))


def market_cap_rank_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return company.market_cap_rank(company.latest_profile(_snapshots(spark, root)), 10)


def analyst_consensus_changes(spark: SparkSession, root: str) -> DataFrame:
    return company.consensus_changes(_snapshots(spark, root))


def company_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return company.snapshot_versions(_snapshots(spark, root))


# --- news analytics --------------------------------------------------------------------------

def _articles(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_news(_t(spark, root, "news_data"))


def news_source_monthly(spark: SparkSession, root: str) -> DataFrame:
    return news.source_monthly(_articles(spark, root))


def sentiment_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return news.sentiment_daily_counts(_articles(spark, root))


def news_with_last_close(spark: SparkSession, root: str) -> DataFrame:
    return news.with_last_close(_articles(spark, root), _bars(spark, root), probes=_t(spark, root, "news_data"))


def sentiment_next_day_return(spark: SparkSession, root: str) -> DataFrame:
    return news.next_bar_return_by_label(_articles(spark, root), _bars(spark, root),
                                         probes=_t(spark, root, "news_data"))


def news_multi_symbol_urls(spark: SparkSession, root: str) -> DataFrame:
    return news.multi_symbol_urls(_t(spark, root, "news_data"))


def approx_distinct_symbols_per_day(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "news_data").where(F.col("time_published").isNotNull())
    return sketches.approx_distinct(df, ["time_published"], "symbol", "symbols_est")


def approx_distinct_articles_per_source(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "news_data").where(F.col("source").isNotNull())
    return sketches.approx_distinct(df, ["source"], "url", "urls_est")


def approx_heavy_hitter_symbols(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitters(_t(spark, root, "news_data"), "symbol", 0.01)


def news_co_mention_components(spark: SparkSession, root: str) -> DataFrame:
    rows = _t(spark, root, "news_data")
    nodes = rows.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("node")).distinct()
    return graph.components(nodes, graph.co_mention_edges(rows))


def co_mention_rank(spark: SparkSession, root: str) -> DataFrame:
    """How central each symbol is in articles that mention several."""
    return centrality.co_mention_rank(_t(spark, root, "news_data"))


def distinct_articles_any_range(spark: SparkSession, root: str, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct articles in ranges of load dates, by default every day, month and year and the whole span."""
    path = tables.table_path(run_dir(spark, "articles"), "article_sketches")
    stored.store_article_sketches(_t(spark, root, "news_data"), path)
    sketched = spark.read.parquet(path)
    return stored.articles_in_ranges(sketched, stored.calendar_ranges(sketched) if ranges is None else ranges)


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_model.classify(_articles(spark, root))


# --- data quality ----------------------------------------------------------------------------

def bar_sanity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of both raw bar feeds, written to a quarantine table."""
    found = (quality.bar_rule_violations(_t(spark, root, "historical_data"), "historical")
             .unionByName(quality.bar_rule_violations(_t(spark, root, "daily_data"), "daily")))
    out = tables.table_path(run_dir(spark, "bar_violations"), "bar_violations")
    tables.append(found, out)
    return tables.read_path(spark, out, found.schema)


def feed_reconcile_bars(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_feeds(_t(spark, root, "historical_data"), _t(spark, root, "daily_data"))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    def tag(name: str, feed: str) -> DataFrame:
        return _t(spark, root, name).select(F.lit(feed).alias("feed"), "symbol", "date")
    tagged = (tag("historical_data", "historical").unionByName(tag("daily_data", "daily"))
              .unionByName(tag("fact_stocks_prior", "fact")))
    return quality.coverage(tagged)


def stale_symbols(spark: SparkSession, root: str, min_lag: int = 5) -> DataFrame:
    return quality.stale_symbols(_t(spark, root, "fact_stocks_prior"), min_lag)


def fact_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_days(_t(spark, root, "fact_stocks_prior"), _t(spark, root, "historical_data"),
                                _t(spark, root, "daily_data"))


SYMBOL_TABLES = ["historical_data", "daily_data", "daily_quotes", "company_info_data", "news_data",
                 "fact_stocks_prior", "watchlist"]


def symbol_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.case_conflicts([_t(spark, root, n) for n in SYMBOL_TABLES])


def fact_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_partition_counts(_t(spark, root, "fact_stocks_prior"))


def quote_latest_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent raw quote snapshot (ties broken on the remaining columns)."""
    quotes = _t(spark, root, "daily_quotes").where(F.col("symbol").isNotNull())
    return dedup.greatest_row(quotes, ["symbol"], first=["timestamp"])


# --- tables made from published ones ------------------------------------------------------

def dim_company_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The company dimension as versions with the dates they hold for."""
    out = tables.table_path(run_dir(spark, "company_versions"), "dim_company_scd2")
    dims.build_company_versions(_t(spark, root, "company_info_data"), out)
    return spark.read.parquet(out)


def build_stock_day_mart(spark: SparkSession, root: str) -> DataFrame:
    """The reporting table: each symbol's day with return, company and news since the last bar."""
    out = tables.table_path(run_dir(spark, "stock_days"), "stock_days")
    tables.replace(published.stock_days(_bars(spark, root), _snapshots(spark, root), staging.stg_news(_t(spark, root, "news_data"))), out)
    return spark.read.parquet(out)


def validate_published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows of the fact table and both dimensions that break a key, date or reference rule."""
    quarantine = tables.table_path(run_dir(spark, "validation"), "faulty_rows")
    return published.validate(_t(spark, root, "fact_stocks_prior"), build_dim_company(spark, root), build_dim_news(spark, root), quarantine)


def salvage_failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load the usable responses of failed batches of all feeds, and count them by batch."""
    work, report = run_dir(spark, "salvage"), None
    for feed in landed_src.FEEDS:
        run = ingest.run_feed(spark, feed, _t(spark, root, f"{feed}_landed"), work)
        part = ingest.salvage_feed(run, work)
        report = part if report is None else report.unionByName(part)
    return report

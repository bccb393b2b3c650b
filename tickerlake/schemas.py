"""Declared schemas for every table the library reads or writes.

Nothing is inferred: landed responses, JSON payloads, raw tables and published
tables all have a fixed ``StructType``.  JSON payload leaves are decoded as
strings and converted afterwards (see ``tickerlake.functions.casts``), because
``from_json`` silently nulls a numeric field that arrives as numeric text.
JSON field names are case-sensitive; table columns are lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def ddl(spec: str) -> T.StructType:
    """Turn a flat ``name TYPE, ...`` column list into a StructType (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.upper()]))
    return T.StructType(fields)


def _all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# --- landed responses: one row per API response -----------------------------

LANDED = ddl(
    "response_id BIGINT, request_symbol STRING, load_date DATE, fetched_at TIMESTAMP_NTZ, body STRING"
)

# --- JSON payloads (field names exactly as the APIs spell them) ------------

HISTORY_BAR_FIELDS = [
    "date", "open", "high", "low", "close", "adjClose", "volume", "unadjustedVolume",
    "change", "changePercent", "vwap", "label", "changeOverTime",
]
HISTORY_PAYLOAD = T.StructType([
    T.StructField("historicalStockList", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("historical", T.ArrayType(_all_strings(HISTORY_BAR_FIELDS))),
    ]))),
])

QUOTE_FIELDS = [
    "symbol", "name", "price", "changesPercentage", "change", "dayLow", "dayHigh", "yearHigh",
    "yearLow", "marketCap", "priceAvg50", "priceAvg200", "exchange", "volume", "avgVolume",
    "open", "previousClose", "eps", "pe", "sharesOutstanding", "timestamp",
]
QUOTE_PAYLOAD = T.ArrayType(_all_strings(QUOTE_FIELDS))

OVERVIEW_FIELDS = [
    "Symbol", "AssetType", "Name", "Description", "Exchange", "Currency", "Country", "Sector",
    "Industry", "MarketCapitalization", "DividendPerShare", "AnalystTargetPrice",
    "AnalystRatingStrongBuy", "AnalystRatingBuy", "AnalystRatingHold", "AnalystRatingSell",
    "AnalystRatingStrongSell",
]
OVERVIEW_PAYLOAD = _all_strings(OVERVIEW_FIELDS)

NEWS_ITEM_FIELDS = ["title", "url", "time_published", "summary", "source", "overall_sentiment_label"]
NEWS_ITEM = _all_strings(NEWS_ITEM_FIELDS)
NEWS_PAYLOAD = T.StructType([T.StructField("feed", T.ArrayType(T.StringType()))])  # items stay JSON text until chosen

# --- raw warehouse tables ----------------------------------------------------

HISTORICAL_DATA = ddl(
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adjclose DOUBLE, "
    "volume BIGINT, unadjustedvolume BIGINT, change DOUBLE, changepercent DOUBLE, vwap DOUBLE, "
    "label STRING, changeovertime DOUBLE"
)
DAILY_DATA = ddl(
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adjclose DOUBLE, "
    "volume BIGINT, unadjustedvolume BIGINT, change DOUBLE, changepercent DOUBLE, swap DOUBLE, "
    "label STRING, changeovertime DOUBLE"
)
DAILY_QUOTES = ddl(
    "symbol STRING, name STRING, price DOUBLE, changespercentage DOUBLE, change DOUBLE, "
    "daylow DOUBLE, dayhigh DOUBLE, yearhigh DOUBLE, yearlow DOUBLE, marketcap DOUBLE, "
    "priceavg50 DOUBLE, priceavg200 DOUBLE, exchange STRING, volume BIGINT, avgvolume BIGINT, "
    "open DOUBLE, previousclose DOUBLE, eps DOUBLE, pe DOUBLE, sharesoutstanding BIGINT, timestamp DATE"
)
COMPANY_INFO_DATA = ddl(
    "symbol STRING, date DATE, assettype STRING, name STRING, description STRING, exchange STRING, "
    "currency STRING, country STRING, sector STRING, industry STRING, marketcapitalization BIGINT, "
    "dividendpershare DOUBLE, analysttargetprice DOUBLE, analystratingstrongbuy BIGINT, "
    "analystratingbuy BIGINT, analystratinghold BIGINT, analystratingsell BIGINT, "
    "analystratingstrongsell BIGINT"
)
NEWS_DATA = ddl(
    "symbol STRING, date DATE, title STRING, url STRING, time_published DATE, summary STRING, "
    "source STRING, overall_sentiment_label STRING"
)
WATCHLIST = ddl("symbol STRING, list_name STRING, added_on DATE")

# --- published tables ---------------------------------------------------------

FACT_STOCKS = ddl(
    "stock_id STRING, symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adjclose DOUBLE, volume BIGINT, unadjustedvolume BIGINT, change DOUBLE, changepercent DOUBLE, "
    "vwap DOUBLE, label STRING, changeovertime DOUBLE"
)
DIM_COMPANY = ddl(
    "company_id STRING, symbol STRING, date DATE, assettype STRING, name STRING, description STRING, "
    "exchange STRING, currency STRING, country STRING, sector STRING, industry STRING, "
    "marketcapitalization BIGINT, dividendpershare DOUBLE, analysttargetprice DOUBLE, "
    "analyst_rating_buy BIGINT, analystratinghold BIGINT, analyst_rating_sell BIGINT"
)
DIM_NEWS = ddl(
    "news_id STRING, symbol STRING, title STRING, url STRING, time_published DATE, summary STRING, "
    "source STRING, overall_sentiment_label STRING, date DATE"
)

# Every raw or published table by its name, so that scans never infer.
TABLES: dict[str, T.StructType] = {
    "history_landed": LANDED,
    "quote_landed": LANDED,
    "overview_landed": LANDED,
    "news_landed": LANDED,
    "historical_data": HISTORICAL_DATA,
    "daily_data": DAILY_DATA,
    "daily_quotes": DAILY_QUOTES,
    "company_info_data": COMPANY_INFO_DATA,
    "news_data": NEWS_DATA,
    "watchlist": WATCHLIST,
    "fact_stocks": FACT_STOCKS,
    "fact_stocks_prior": FACT_STOCKS,
    "fact_stocks_stopped": FACT_STOCKS,
    "dim_company": DIM_COMPANY,
    "dim_news": DIM_NEWS,
}

"""Landed API responses and their decoding into typed raw rows.

Each feed lands one row per API response: ``(response_id, request_symbol,
load_date, fetched_at, body)``, where ``body`` is the response text or NULL when
the request failed.  A *batch* is one feed and one load date.

Decoding runs per response on the executors, with ``from_json`` against a
declared payload schema whose leaves are all strings, then strict conversions.
Each decoded response carries

* ``reason``: why the loaders skip it or why it fails its batch (NULL when clean):
  ``no_body``, ``not_json``, ``no_payload`` or ``bad_value``;
* ``bad_field``: the first output column that failed conversion;
* ``skipped``: True for responses that are dropped without failing the batch
  (overview and news requests that returned nothing usable);
* ``rows``: the typed output rows as an array, exploded only after the batch
  verdict is known.

A batch loads only if none of its responses failed; failing batches add nothing.
The verdict is a small aggregate (one row per batch) joined back, so no batch is
ever gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.casts import (
    compact_timestamp,
    epoch_seconds_to_date,
    iso_date,
    strict_double,
    strict_long,
)
from tickerlake.functions.ratings import rating_sentinel

FEEDS = ("history", "quote", "overview", "news")

# Raw table each feed appends to.
FEED_TABLES = {
    "history": "historical_data",
    "quote": "daily_quotes",
    "overview": "company_info_data",
    "news": "news_data",
}

# Articles published before this instant are dropped, as the news request asks.
NEWS_TIME_FROM = "20240101T000000"
# Articles kept per news response, in feed order.
NEWS_ITEMS_PER_RESPONSE = 3

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT}

DECODED_COLUMNS = ["feed", "response_id", "request_symbol", "load_date", "reason", "bad_field",
                   "skipped", "n_rows", "rows"]


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed responses (Parquet, or JSON Lines with ``fmt='json'``) with the declared envelope."""
    return spark.read.schema(schemas.LANDED).format(fmt).load(path).select(*schemas.LANDED.fieldNames())


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])


def _json(body: Column) -> Column:
    """The body if all of it is one strict JSON value, else NULL: nothing may follow, and quotes are double."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 1, body)


def _not_json(body: Column) -> Column:
    return _json(body).isNull()


def _first_null_field(rows: Column, required: list[str]) -> Column:
    """Name of the first required field that is NULL in any row of ``rows`` (NULL when none)."""
    per_row = F.transform(rows, lambda r: F.coalesce(*[F.when(r[n].isNull(), F.lit(n)) for n in required]))
    return F.get(F.filter(per_row, lambda x: x.isNotNull()), 0)


def _finish(df: DataFrame, feed: str, reason: Column, bad_field: Column, skipped: Column) -> DataFrame:
    return (df.withColumn("bad_field", bad_field)
            .withColumn("reason", reason)
            .select(F.lit(feed).alias("feed"), "response_id", "request_symbol", "load_date",
                    "reason",
                    F.when(F.col("reason") == "bad_value", F.col("bad_field")).alias("bad_field"),
                    skipped.alias("skipped"),
                    F.coalesce(F.size("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                    "rows"))


# --- history -------------------------------------------------------------------

_HISTORY_DOUBLES = ["open", "high", "low", "close", "adjclose", "change", "changepercent", "vwap",
                    "changeovertime"]
_HISTORY_LONGS = ["volume", "unadjustedvolume"]


def _history_bar(symbol: Column, b: Column) -> Column:
    return F.struct(
        symbol.alias("symbol"),
        iso_date(b["date"]).alias("date"),
        strict_double(b["open"]).alias("open"),
        strict_double(b["high"]).alias("high"),
        strict_double(b["low"]).alias("low"),
        strict_double(b["close"]).alias("close"),
        strict_double(b["adjClose"]).alias("adjclose"),
        strict_long(b["volume"]).alias("volume"),
        strict_long(b["unadjustedVolume"]).alias("unadjustedvolume"),
        strict_double(b["change"]).alias("change"),
        strict_double(b["changePercent"]).alias("changepercent"),
        strict_double(b["vwap"]).alias("vwap"),
        b["label"].alias("label"),
        strict_double(b["changeOverTime"]).alias("changeovertime"),
    )


def decode_history(landed: DataFrame) -> DataFrame:
    """One history response holds several symbols, each with its bars; the symbol is copied down."""
    body = F.col("body")
    df = landed.withColumn("_p", F.from_json(_json(body), _with_corrupt(schemas.HISTORY_PAYLOAD), _JSON_OPTIONS))
    items = F.col("_p.historicalStockList")
    bars = F.flatten(F.transform(
        F.filter(items, lambda it: it["historical"].isNotNull()),
        lambda it: F.transform(it["historical"], lambda b: _history_bar(it["symbol"], b))))
    df = df.withColumn("rows", bars)
    bad = _first_null_field(F.col("rows"), ["date"] + _HISTORY_DOUBLES[:5] + _HISTORY_LONGS + _HISTORY_DOUBLES[5:])
    reason = (F.when(body.isNull(), "no_body")
              .when(items.isNull(), F.when(_not_json(body), "not_json").otherwise("no_payload"))
              .when(F.col("bad_field").isNotNull(), "bad_value"))
    return _finish(df, "history", reason, bad, F.lit(False))


# --- quotes --------------------------------------------------------------------

def _quote_row(q: Column) -> Column:
    return F.struct(
        q["symbol"].alias("symbol"),
        q["name"].alias("name"),
        strict_double(q["price"]).alias("price"),
        strict_double(q["changesPercentage"]).alias("changespercentage"),
        strict_double(q["change"]).alias("change"),
        strict_double(q["dayLow"]).alias("daylow"),
        strict_double(q["dayHigh"]).alias("dayhigh"),
        strict_double(q["yearHigh"]).alias("yearhigh"),
        strict_double(q["yearLow"]).alias("yearlow"),
        strict_double(q["marketCap"]).alias("marketcap"),
        strict_double(q["priceAvg50"]).alias("priceavg50"),
        strict_double(q["priceAvg200"]).alias("priceavg200"),
        q["exchange"].alias("exchange"),
        strict_long(q["volume"]).alias("volume"),
        strict_long(q["avgVolume"]).alias("avgvolume"),
        strict_double(q["open"]).alias("open"),
        strict_double(q["previousClose"]).alias("previousclose"),
        strict_double(q["eps"]).alias("eps"),
        strict_double(q["pe"]).alias("pe"),
        strict_long(q["sharesOutstanding"]).alias("sharesoutstanding"),
        epoch_seconds_to_date(strict_long(q["timestamp"])).alias("timestamp"),
    )


def decode_quotes(landed: DataFrame) -> DataFrame:
    """A quote response is one top-level JSON array with one object per symbol."""
    body = F.col("body")
    arr = F.from_json(_json(body), schemas.QUOTE_PAYLOAD)
    df = landed.withColumn("_a", arr).withColumn("rows", F.transform(F.col("_a"), _quote_row))
    required = (["price", "changespercentage", "change", "daylow", "dayhigh", "yearhigh", "yearlow",
                 "marketcap", "priceavg50", "priceavg200", "volume", "avgvolume", "open",
                 "previousclose", "eps", "pe", "sharesoutstanding", "timestamp"])
    bad = _first_null_field(F.col("rows"), required)
    reason = (F.when(body.isNull(), "no_body")
              .when(F.col("_a").isNull(), F.when(_not_json(body), "not_json").otherwise("no_payload"))
              .when(~F.regexp_like(body, F.lit(r"^\s*\[")), "no_payload")
              .when(F.col("bad_field").isNotNull(), "bad_value"))
    return _finish(df, "quote", reason, bad, F.lit(False))


# --- overviews -----------------------------------------------------------------

_OVERVIEW_NUMERIC = ["marketcapitalization", "dividendpershare", "analysttargetprice",
                     "analystratingstrongbuy", "analystratingbuy", "analystratinghold",
                     "analystratingsell", "analystratingstrongsell"]


def decode_overviews(landed: DataFrame) -> DataFrame:
    """One flat object per response; a NULL body or anything but a JSON object is skipped."""
    body = F.col("body")
    df = landed.withColumn("_p", F.from_json(_json(body), _with_corrupt(schemas.OVERVIEW_PAYLOAD), _JSON_OPTIONS))
    p = F.col("_p")
    row = F.struct(
        p["Symbol"].alias("symbol"),
        F.col("load_date").alias("date"),
        p["AssetType"].alias("assettype"),
        p["Name"].alias("name"),
        p["Description"].alias("description"),
        p["Exchange"].alias("exchange"),
        p["Currency"].alias("currency"),
        p["Country"].alias("country"),
        p["Sector"].alias("sector"),
        p["Industry"].alias("industry"),
        strict_long(p["MarketCapitalization"]).alias("marketcapitalization"),
        strict_double(p["DividendPerShare"]).alias("dividendpershare"),
        strict_double(p["AnalystTargetPrice"]).alias("analysttargetprice"),
        rating_sentinel(p["AnalystRatingStrongBuy"]).alias("analystratingstrongbuy"),
        rating_sentinel(p["AnalystRatingBuy"]).alias("analystratingbuy"),
        rating_sentinel(p["AnalystRatingHold"]).alias("analystratinghold"),
        rating_sentinel(p["AnalystRatingSell"]).alias("analystratingsell"),
        rating_sentinel(p["AnalystRatingStrongSell"]).alias("analystratingstrongsell"),
    )
    # All payload leaves are strings, so a corrupt record means "not a JSON object".
    not_object = p.isNull() | p[_CORRUPT].isNotNull()
    df = df.withColumn("rows", F.when(~not_object, F.array(row)))
    raw_numeric = ["MarketCapitalization", "DividendPerShare", "AnalystTargetPrice", "AnalystRatingStrongBuy",
                   "AnalystRatingBuy", "AnalystRatingHold", "AnalystRatingSell", "AnalystRatingStrongSell"]
    no_numbers = F.coalesce(*[p[n] for n in raw_numeric]).isNull()
    bad = _first_null_field(F.col("rows"), _OVERVIEW_NUMERIC)
    reason = (F.when(body.isNull(), "no_body")
              .when(not_object, "not_json")
              .when(no_numbers, "no_payload")
              .when(F.col("bad_field").isNotNull(), "bad_value"))
    skipped = body.isNull() | not_object
    return _finish(df, "overview", reason, bad, skipped)


# --- news ----------------------------------------------------------------------

def _published(item: Column) -> Column:
    """The publication time of a feed item that is still JSON text."""
    return compact_timestamp(F.get_json_object(item, "$.time_published"))


def _articles(items: Column) -> Column:
    """Feed items in JSON text as ``news_data`` rows, tagged with the request's symbol and load date."""
    parsed = F.transform(items, lambda it: F.from_json(it, schemas.NEWS_ITEM))
    return F.transform(parsed, lambda it: F.struct(
        F.col("request_symbol").alias("symbol"),
        F.col("load_date").alias("date"),
        it["title"].alias("title"),
        it["url"].alias("url"),
        F.to_date(compact_timestamp(it["time_published"])).alias("time_published"),
        it["summary"].alias("summary"),
        it["source"].alias("source"),
        it["overall_sentiment_label"].alias("overall_sentiment_label"),
    ))


def _feed(landed: DataFrame) -> DataFrame:
    """Adds ``_feed``, the body's news items as JSON text; NULL where the body has no feed."""
    return landed.withColumn("_feed", F.from_json(_json(F.col("body")), schemas.NEWS_PAYLOAD)["feed"])


def decode_news(landed: DataFrame, time_from: str = NEWS_TIME_FROM, limit: int = NEWS_ITEMS_PER_RESPONSE) -> DataFrame:
    """Keep the first ``limit`` articles published from ``time_from`` on, in feed order.

    Articles whose time cannot be read are not filtered out; if one of them is
    among those kept, its batch fails.  Later articles are never examined.
    """
    body, feed = F.col("body"), F.col("_feed")
    recent = F.filter(feed, lambda it: F.coalesce(_published(it) >= compact_timestamp(F.lit(time_from)), F.lit(True)))
    df = _feed(landed).withColumn("rows", _articles(F.slice(recent, 1, limit)))
    bad = _first_null_field(F.col("rows"), ["time_published"])
    not_json = F.when(feed.isNull(), _not_json(body)).otherwise(F.lit(False))
    reason = (F.when(body.isNull(), "no_body")
              .when(not_json, "not_json")
              .when(feed.isNull(), "no_payload")
              .when(F.col("bad_field").isNotNull(), "bad_value"))
    skipped = body.isNull() | not_json
    return _finish(df, "news", reason, bad, skipped)


def readable_news(landed: DataFrame, time_from: str = NEWS_TIME_FROM, limit: int | None = None) -> DataFrame:
    """The first ``limit`` articles (None: all) of each feed with a readable time from ``time_from`` on."""
    recent = F.filter(F.col("_feed"), lambda it: _published(it) >= compact_timestamp(F.lit(time_from)))
    kept = recent if limit is None else F.slice(recent, 1, limit)
    return _feed(landed).select(F.inline(_articles(kept)))


def undated_news(landed: DataFrame) -> DataFrame:
    """``response_id, item`` of the feed items whose publication time cannot be read."""
    return (_feed(landed).select("response_id", F.explode("_feed").alias("item"))
            .where(_published(F.col("item")).isNull()))


DECODERS = {
    "history": decode_history,
    "quote": decode_quotes,
    "overview": decode_overviews,
    "news": decode_news,
}


def decode(feed: str, landed: DataFrame) -> DataFrame:
    return DECODERS[feed](landed)


# --- batch verdicts --------------------------------------------------------------

def batch_verdicts(decoded: DataFrame) -> DataFrame:
    """One row per (feed, load_date): responses, skipped, loaded, rows_out.

    A batch fails when any response in it fails (a reason other than a skip).
    """
    failing = F.col("reason").isNotNull() & ~F.col("skipped")
    agg = (decoded.groupBy("feed", "load_date")
           .agg(F.count(F.lit(1)).alias("responses"),
                F.count_if(F.col("skipped")).alias("skipped"),
                F.max(failing).alias("_failed"),
                F.sum(F.when(F.col("reason").isNull(), F.col("n_rows")).otherwise(F.lit(0))).alias("_good")))
    loaded = ~F.col("_failed")
    return agg.select("feed", "load_date", "responses", "skipped", loaded.alias("loaded"),
                      F.when(loaded, F.col("_good")).otherwise(F.lit(0)).cast("bigint").alias("rows_out"))


def loaded_rows(decoded: DataFrame, verdicts: DataFrame, out_schema: T.StructType,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode the rows of clean responses in batches that loaded (``keep``: envelope columns to carry)."""
    ok = verdicts.where("loaded").select("feed", "load_date")
    clean = decoded.where(F.col("reason").isNull()).join(ok, ["feed", "load_date"], "left_semi")
    exploded = clean.select(*[F.col(k).alias(f"_env_{k}") for k in keep], F.inline("rows"))
    return exploded.select(*[F.col(f"_env_{k}").alias(k) for k in keep], *out_schema.fieldNames())


def failures(decoded: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every response that is skipped or fails its batch, with its reason.

    ``batch_failed`` is True when some response of the batch fails it; skipped ones do not.
    """
    v = verdicts.select("feed", "load_date", (~F.col("loaded")).alias("batch_failed"))
    return (decoded.where(F.col("reason").isNotNull())
            .select("feed", "response_id", "load_date", "reason", "bad_field")
            .join(v, ["feed", "load_date"], "left")
            .select("feed", "response_id", "load_date", "reason", "batch_failed", "bad_field"))


@dataclass
class IngestResult:
    """The lazily evaluated outputs of decoding one feed's landed responses."""

    feed: str
    decoded: DataFrame
    verdicts: DataFrame
    rows: DataFrame
    failures: DataFrame


def ingest(feed: str, landed: DataFrame) -> IngestResult:
    decoded = decode(feed, landed)
    return result_from_decoded(feed, decoded)


def result_from_decoded(feed: str, decoded: DataFrame) -> IngestResult:
    verdicts = batch_verdicts(decoded)
    out_schema = schemas.TABLES[FEED_TABLES[feed]]
    return IngestResult(feed, decoded, verdicts, loaded_rows(decoded, verdicts, out_schema),
                        failures(decoded, verdicts))

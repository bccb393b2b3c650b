"""Plain-Python loaders that decode landed responses one by one, as a brute-force check of the Spark jobs.

Numbers are read as their JSON text (like the Spark decoder, which reads every
leaf as a string) and converted with the same acceptance rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pandas as pd

FAIL = object()

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_COMPACT = re.compile(r"^\d{8}T\d{6}$")
TIME_FROM = dt.datetime(2024, 1, 1)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def to_double(v):
    t = _text(v)
    if t is None:
        return FAIL
    try:
        x = float(t.strip())
    except ValueError:
        return FAIL
    return x if math.isfinite(x) else FAIL


def to_long(v):
    t = _text(v)
    if t is None:
        return FAIL
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return FAIL
    if not d.is_finite():
        return FAIL
    n = int(d)
    return n if -(2 ** 63) <= n < 2 ** 63 else FAIL


def rating(v):
    return -1 if v == "-" else to_long(v)


def iso_date(v):
    if not isinstance(v, str) or not _ISO.match(v):
        return FAIL
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return FAIL


def compact_ts(v):
    if not isinstance(v, str) or not _COMPACT.match(v):
        return FAIL
    try:
        return dt.datetime.strptime(v, "%Y%m%dT%H%M%S")
    except ValueError:
        return FAIL


def _parse(body):
    try:
        return True, json.loads(body, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return False, None


def _convert(raw: dict, spec):
    out = []
    for name, conv in spec:
        value = conv(raw.get(name))
        if value is FAIL:
            return None, name
        out.append(value)
    return out, None


HISTORY_SPEC = [("date", iso_date), ("open", to_double), ("high", to_double), ("low", to_double),
                ("close", to_double), ("adjClose", to_double), ("volume", to_long), ("unadjustedVolume", to_long),
                ("change", to_double), ("changePercent", to_double), ("vwap", to_double),
                ("label", _text), ("changeOverTime", to_double)]

QUOTE_SPEC = [("symbol", _text), ("name", _text)] + [(n, to_double) for n in [
    "price", "changesPercentage", "change", "dayLow", "dayHigh", "yearHigh", "yearLow", "marketCap",
    "priceAvg50", "priceAvg200"]] + [("exchange", _text), ("volume", to_long), ("avgVolume", to_long)] + [
    (n, to_double) for n in ["open", "previousClose", "eps", "pe"]] + [
    ("sharesOutstanding", to_long),
    ("timestamp", lambda v: FAIL if to_long(v) is FAIL else dt.date(1970, 1, 1) + dt.timedelta(days=to_long(v) // 86400))]

OVERVIEW_TEXT = ["AssetType", "Name", "Description", "Exchange", "Currency", "Country", "Sector", "Industry"]
OVERVIEW_NUMERIC = [("MarketCapitalization", to_long), ("DividendPerShare", to_double), ("AnalystTargetPrice", to_double),
                    ("AnalystRatingStrongBuy", rating), ("AnalystRatingBuy", rating), ("AnalystRatingHold", rating),
                    ("AnalystRatingSell", rating), ("AnalystRatingStrongSell", rating)]


def decode(feed: str, row) -> tuple[str | None, bool, list]:
    """(reason, skipped, rows) for one landed response."""
    body = row.body
    if body is None:
        return "no_body", feed in ("overview", "news"), []
    ok, obj = _parse(body)
    if not ok:
        return "not_json", feed in ("overview", "news"), []
    if feed == "history":
        items = obj.get("historicalStockList") if isinstance(obj, dict) else None
        if not isinstance(items, list):
            return "no_payload", False, []
        rows, bad = [], None
        for item in items:
            for bar in (item.get("historical") or []):
                vals, bad_field = _convert(bar, HISTORY_SPEC)
                if vals is None:
                    bad = bad or bad_field
                else:
                    rows.append([_text(item.get("symbol"))] + vals)
        return ("bad_value" if bad else None), False, rows
    if feed == "quote":
        if not isinstance(obj, list):
            return "no_payload", False, []
        rows = []
        for q in obj:
            vals, bad_field = _convert(q, QUOTE_SPEC)
            if vals is None:
                return "bad_value", False, []
            rows.append(vals)
        return None, False, rows
    if feed == "overview":
        if not isinstance(obj, dict):
            return "not_json", True, []
        if all(obj.get(n) is None for n, _ in OVERVIEW_NUMERIC):
            return "no_payload", False, []
        nums, bad_field = _convert(obj, OVERVIEW_NUMERIC)
        if nums is None:
            return "bad_value", False, []
        text = [_text(obj.get(n)) for n in OVERVIEW_TEXT]
        return None, False, [[_text(obj.get("Symbol")), row.load_date] + text + nums]
    feed_items = obj.get("feed") if isinstance(obj, dict) else None
    if not isinstance(feed_items, list):
        return "no_payload", False, []
    kept = []
    for it in feed_items:
        ts = compact_ts(it.get("time_published"))
        if ts is not FAIL and ts < TIME_FROM:
            continue
        kept.append((it, ts))
        if len(kept) == 3:
            break
    rows = []
    for it, ts in kept:
        if ts is FAIL:
            return "bad_value", False, []
        rows.append([row.request_symbol, row.load_date, _text(it.get("title")), _text(it.get("url")), ts.date(),
                     _text(it.get("summary")), _text(it.get("source")), _text(it.get("overall_sentiment_label"))])
    return None, False, rows


def load(feed: str, landed: pd.DataFrame):
    """(rows appended, failure report rows, batch summary rows) for one feed."""
    decoded = [(r, *decode(feed, r)) for r in landed.itertuples(index=False)]
    batches: dict = {}
    for r, reason, skipped, rows in decoded:
        b = batches.setdefault(r.load_date, {"responses": 0, "skipped": 0, "failed": False, "rows": []})
        b["responses"] += 1
        b["skipped"] += int(bool(skipped))
        if reason is not None and not skipped:
            b["failed"] = True
        if reason is None:
            b["rows"].extend(rows)
    appended, summary = [], []
    for day, b in batches.items():
        out = [] if b["failed"] else b["rows"]
        appended.extend(out)
        summary.append((feed, day, b["responses"], b["skipped"], not b["failed"], len(out)))
    failures = [(feed, r.response_id, r.load_date, reason, batches[r.load_date]["failed"])
                for r, reason, skipped, rows in decoded if reason is not None]
    return appended, failures, summary

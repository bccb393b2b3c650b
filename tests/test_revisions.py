"""Preview of a full refresh and the repair of ticker spellings, on small tables made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import staging
from tickerlake.plans import fact, revisions
from tickerlake.sources import tables


def _facts(spark, *rows):
    """Fact rows of (symbol, day of January or None, close, volume)."""
    given = spark.createDataFrame([(s, d and dt.date(2025, 1, d), c, v) for s, d, c, v in rows],
                                  "symbol string, date date, close double, volume bigint")
    return staging.stg_historical(given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                                 for f in schemas.HISTORICAL_DATA]))


def _plain(rows):
    return sorted(((r.symbol, r.date and r.date.day, r.close, r.volume) for r in rows.collect()), key=str)


def test_preview_tells_added_removed_changed_and_doubled_keys(spark):
    published = _facts(spark, ("SAME", 2, 1.0, 5), ("GONE", 2, 1.0, 5), ("TWICE", 2, 1.0, 5), ("TWICE", 2, 1.0, 5),
                       ("MOVED", 2, 1.0, 5), ("SWAP", 2, 1.0, 5), ("SWAP", 2, 2.0, 6), ("ZERO", 2, 0.0, None))
    refreshed = _facts(spark, ("SAME", 2, 1.0, 5), ("NEW", 2, 1.0, 5), ("TWICE", 2, 1.0, 5),
                       ("MOVED", 2, 2.0, None), ("SWAP", 2, 1.0, 6), ("SWAP", 2, 2.0, 5), ("ZERO", 2, -0.0, None))
    names = published.unionByName(refreshed).select("stock_id", "symbol").distinct()
    got = {r.symbol: (r.status, r.rows_before, r.rows_after, r.changed_columns)
           for r in revisions.refresh_preview(published, refreshed).join(names, "stock_id").collect()}
    assert got == {"GONE": ("removed", 1, 0, []), "NEW": ("added", 0, 1, []), "TWICE": ("changed", 2, 1, []),
                   "MOVED": ("changed", 1, 1, ["close", "volume"]), "SWAP": ("changed", 2, 2, [])}
    assert revisions.refresh_preview(published, published).count() == 0


def test_respelled_rows_give_way_and_repeats_of_right_ones_stay(spark, tmp_path):
    target, quarantine = str(tmp_path / "fact_stocks"), str(tmp_path / "dropped")
    fact.build(_facts(spark, ("AAA", 2, 1.0, 5), ("AAA", 2, 1.0, 5), ("aaa", 2, 9.0, 99), ("aaa", 3, 2.0, 5), (" AAA ", 3, 1.0, 6),
                      ("aaa", None, 1.0, 1), ("aaa", None, 1.0, 1), ("BBB", 4, 1.0, 1), (None, 2, 1.0, 1)), target)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "fact_stocks" / "date=2025-01-04").iterdir()}
    revisions.repair_spellings(spark, target, quarantine)
    table = tables.read_path(spark, target, schemas.FACT_STOCKS)
    want = _facts(spark, ("AAA", 2, 1.0, 5), ("AAA", 2, 1.0, 5), ("AAA", 3, 1.0, 6), ("AAA", None, 1.0, 1), ("AAA", None, 1.0, 1),
                  ("BBB", 4, 1.0, 1), (None, 2, 1.0, 1))
    assert _plain(table) == _plain(want) and table.exceptAll(want).count() == 0
    assert _plain(spark.read.parquet(quarantine)) == [("AAA", 2, 9.0, 99), ("AAA", 3, 2.0, 5)]
    assert {r.spelling for r in spark.read.parquet(quarantine).collect()} == {"aaa"}
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "fact_stocks" / "date=2025-01-04").iterdir()}
    noted = fact.last_run(spark, target)
    revisions.repair_spellings(spark, target, quarantine)
    assert fact.last_run(spark, target) == noted

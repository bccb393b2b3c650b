"""Bounded training samples, and the split of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def spread_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``doc_id``: the same rows on every run."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))


def even_sample(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` rows at most, shared evenly by the values of ``column``; what rare values leave over goes to the others."""
    chosen, left = F.lit(False), most
    counts = rows.groupBy(column).count().where(F.col(column).isNotNull()).orderBy("count", column).collect()
    for k, (value, count) in enumerate(counts):
        bound = min(count, left / (len(counts) - k))
        left -= bound
        place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(7)), 2)
        chosen = chosen | ((F.col(column) == value) & (place < int(bound / count * 2**62)))
    return rows.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int, most: int) -> DataFrame:
    """``doc_id, text, label`` of about ``most`` labelled documents outside the held-out part.

    Only labelled ids are sampled and broadcast, so their number is bounded by ``most``.
    """
    known = labels.where(F.col(label).isNotNull() & (remainder(F.col("doc_id"), parts) != held_out))
    chosen = spread_sample(known.select("doc_id", F.col(label).alias("label")), most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

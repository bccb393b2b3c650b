"""The corpus pipeline: language, exact copies, near copies, benchmark leaks, tokens.

Each stage reads the documents that the stage before it kept, from Parquet.  All
but the last return the columns of ``documents``, whatever further columns it has; the
last returns every remaining document's tokens.

Rows are told apart by id and text together, so an id that stands for several texts
loses none of them.  Null and empty texts have no language and go in the first
stage; so does any text without a letter.  A row that occurs twice is an exact copy.
Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import byte_pairs, decontaminate, exact_dedup, language_id, shingle_join
from tickerlake.session import run_dir


def _key() -> Column:
    """Stands for a row in the stages that drop some: its id, then 24 bits of its text's hash, so that lower ids come first."""
    text = F.coalesce(F.xxhash64("text"), F.lit(0)).bitwiseAND((1 << 24) - 1)
    return F.shiftleft(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), 24) + text


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not among the ``doc_id`` of ``dropped``."""
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key"))
    return rows.join(dropped.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language; texts that are null or have no letter go.

    Where no row names a language, nothing can be learned and nothing is recognised.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify(rows, language_id.train_model(docs), keep="row")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; of rows that are repeated in full, one."""
    repeated = docs.groupBy(_key().alias("doc_id")).count().where("count > 1")
    if not repeated.isEmpty():
        rows = docs.select(F.struct("*").alias("row"), _key().alias("key"))
        once = rows.join(repeated.select(F.col("doc_id").alias("key")), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
        docs = _without(docs, repeated).unionByName(once)
    return _without(docs, exact_dedup.exact_groups(_keyed(docs)).where(~F.col("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs; texts without words stay."""
    groups = shingle_join.near_groups(_keyed(docs), size=5, percent=80)
    return _without(docs, groups.where("component_id != doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontaminate.find_passages(_keyed(docs), benchmark).select("doc_id").distinct())


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks())


STAGES = [
    ("language", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the written result of the one before."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

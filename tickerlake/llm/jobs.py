"""The text jobs by name: each reads its tables under a root folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (alignment, byte_pairs, decontaminate, exact_dedup, language_id, pair_index, quality, secret_scan,
                            shingle_join, spelling, token_counts, toxicity, url_filter)
from tickerlake.llm.samples import remainder
from tickerlake.session import run_dir
from tickerlake.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    labelled = spark.createDataFrame([(u, 1) for u in url_filter.BLOCKED_URLS] + [(u, 0) for u in url_filter.ALLOWED_URLS],
                                     "url string, blocked int")
    return url_filter.judge_urls(_table(spark, root, "pages"), labelled)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose texts are equal but for white space, and name the one that stays."""
    return exact_dedup.exact_groups(_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Locate secrets in every document."""
    return secret_scan.secret_report(secret_scan.find_secrets(_table(spark, root, "documents")))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the tokens again, and give digests of both."""
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_after_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document before and after long numbers are replaced."""
    docs = _table(spark, root, "documents").select("doc_id", "text", token_counts.number_edits(F.col("text")).alias("edits"))
    return token_counts.count_tokens(docs, byte_pairs.read_ranks())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a third of the documents is held out of training."""
    docs = _table(spark, root, "documents")
    found = language_id.identify(docs, language_id.train_model(docs))
    return found.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word runs, directly or through others."""
    return shingle_join.near_groups(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """List the benchmark items that documents hold, word for word or with few edits."""
    return decontaminate.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def _scored(found: DataFrame, threshold: float) -> DataFrame:
    return found.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out of training."""
    docs = _table(spark, root, "documents")
    return _scored(toxicity.score_texts(docs, toxicity.train_model(docs, _table(spark, root, "labels"))), 0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; a fifth of the documents is held out of training."""
    docs = _table(spark, root, "documents")
    return _scored(toxicity.score_texts(docs, quality.train_model(docs, _table(spark, root, "labels"))), 0.3)


def word_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the word-end vocabulary, decode the tokens again, and give digests of both."""
    model = pair_index.read_model()
    decoded = pair_index.decode_documents(pair_index.encode_documents(_table(spark, root, "documents"), model), model)

    def little_endian(token: Column) -> Column:
        """A token's four bytes in hexadecimal, the lowest first."""
        return F.lpad(F.hex(sum(F.shiftleft(F.shiftright(token, 8 * k).bitwiseAND(255).cast("long"), 24 - 8 * k)
                                for k in range(4))), 8, "0")

    ids = F.unhex(F.array_join(F.transform("tokens", little_endian), ""))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two vocabularies in every document, and rate its links by the corpus's counts."""
    table = f"{run_dir(spark, 'alignment')}/aligned"
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    (alignment.align_documents(_table(spark, root, "documents"), alignment.read_models())
     .withColumn("groups_sha256", groups).drop("groups").write.parquet(table))
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return (alignment.link_totals(spark.read.parquet(table), [*counts, "n_shared", "groups_sha256"])
            .select(*counts, "n_best", "count_sum", "groups_sha256", "n_shared"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Group the corpus's words of seven letters and more with their spelling variants.

    Real slips are rare in clean text, so one word in 31, chosen by a checksum of the
    document's id and the word, loses a letter first.
    """
    runs = spelling.letter_runs(_table(spark, root, "documents"))
    check = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")).cast("binary"))
    cut = (F.col("check") % F.char_length("run")).cast("int")
    kept = F.when(F.col("check") % 31 != 0, F.col("run")).otherwise(
        F.concat(F.col("run").substr(F.lit(1), cut), F.col("run").substr(cut + 2, F.char_length("run"))))
    return spelling.variant_groups(spelling.count_words(runs.withColumn("check", check).select(kept.alias("word"))))

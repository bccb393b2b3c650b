"""Grouping spelling variants with permuterm rotations.

A word with a terminator behind it, ``word$``, is turned through all its
rotations.  Rotated so that an edited letter stands last, two words that differ
there agree in all before it: ``xcy`` and ``xdy`` give ``y$xc`` and ``y$xd``, and
``xy``, which lacks the letter, gives ``y$x``.  In the sorted rotations a
replacement or an indel is therefore a range of one prefix, ``y$x``.  Such a range
holds at most one word for each letter of the alphabet, so it is small
however large the corpus is, and one scan of it finds each word's neighbours.

Null and empty texts have no words.  Repeated rows count as often as they stand;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import run_dir

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# How many times more often than a word its form must stand.
DOMINANCE = 10
END = "$"


def _lower(run: Column) -> Column:
    """A-Z in lower case; accented letters stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(run.rlike("[À-Þ]"), F.translate(run, upper, upper.lower())).otherwise(F.lower(run))


def letter_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, run``: every longest run of letters with at least ``least`` of them, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", _lower(F.col("run")).alias("run"))


def count_words(words: DataFrame, least: int = LEAST_LENGTH, count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words with at least ``least`` letters that stand at least ``count`` times."""
    return (words.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= count))


def rotations(words: DataFrame) -> DataFrame:
    """``prefix, letter, opens, n``: each word's rotations, cut before the letter that may be edited.

    ``letter`` is null where the word stands as it is, for those that have one letter
    more.  ``opens`` is false for a letter that repeats the one before it: leaving out
    either gives the same shorter word, which should meet this one only once.
    """
    size = F.char_length("word")
    at = F.explode(F.sequence(F.lit(0), size))
    turned = words.select("word", "n", at.alias("at"))
    head, tail = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    whole = turned.select(F.concat(tail, F.lit(END), head).alias("prefix"), F.lit(None).cast("string").alias("letter"),
                          F.lit(True).alias("opens"), "n")
    letter = F.expr("substring(word, at + 1, 1)")
    edited = turned.where(F.col("at") < size).select(
        F.concat(F.expr("substring(word, at + 2)"), F.lit(END), head).alias("prefix"), letter.alias("letter"),
        ((F.col("at") == 0) | (F.expr("substring(word, at, 1)") != letter)).alias("opens"), "n")
    return whole.unionByName(edited)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many words are one edit away, and the one of them that stands most often.

    Ties go to the first word in code-point order.  Words without such a neighbour have no row.
    """
    ranges = (rotations(words).groupBy("prefix").agg(F.collect_list(F.struct("letter", "opens", "n")).alias("members"))
              .where(F.size("members") > 1))
    head, tail = F.substring_index("prefix", END, -1), F.substring_index("prefix", END, 1)
    ranges = ranges.select(head.alias("head"), tail.alias("tail"), "members", F.explode("members").alias("own"))

    def word(member: Column) -> Column:
        return F.concat("head", F.coalesce(member["letter"], F.lit("")), "tail")

    def near(other: Column) -> Column:
        own = F.col("own")
        meet = F.when(other["letter"].isNull(), own["opens"]).when(own["letter"].isNull(), other["opens"]).otherwise(True)
        return meet & ~other["letter"].eqNullSafe(own["letter"])

    found = F.transform(F.filter("members", near), lambda m: F.struct((-m["n"]).alias("minus_n"), word(m).alias("near")))
    scanned = ranges.select(word(F.col("own")).alias("word"), found.alias("found")).where(F.size("found") > 0)
    return (scanned.groupBy("word").agg(F.sum(F.size("found")).alias("n_near"), F.min(F.array_min("found")).alias("first"))
            .select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.minus_n")).alias("near_n")))


def variant_groups(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table ``word, n`` of distinct words.

    A word's form is its most frequent neighbour, if that stands at least ten times as
    often; its root is the last word reached by following forms.  Counts grow
    tenfold with each step, so the number of steps is at most that of their digits.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    dominant = F.col("near_n") >= DOMINANCE * F.col("n")
    (words.join(neighbours(words), "word", "left")
     .select("word", F.when(dominant, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(dominant, F.col("near_n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots, reach = forms.where("form is not null").select("word", F.col("form").alias("root")), 1
    while DOMINANCE ** reach < most:  # each pass doubles the steps that roots have followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= 2
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

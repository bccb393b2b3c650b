"""A sentiment-label classifier for news articles, trained with Spark ML.

Features are hashed term frequencies of the lower-cased title and summary,
re-weighted by inverse document frequency; the model is a multinomial logistic
regression.  Training (L-BFGS over distributed gradient aggregation) and scoring
are Spark ML stages; only the fitted coefficients, whose size is fixed by the
hash width and the five labels, live on the driver.

Articles whose URL hashes (MD5, lower-case hex) to a leading 0, 1 or 2 are held
out: they are scored but never used to fit the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.news import SENTIMENT_LABELS
from tickerlake.session import run_dir

NUM_FEATURES = 1 << 18
HELD_OUT_PREFIXES = ("0", "1", "2")


def held_out(url: Column) -> Column:
    return F.coalesce(F.substring(F.md5(url), 1, 1).isin(*HELD_OUT_PREFIXES), F.lit(False))


def article_text(df: DataFrame) -> Column:
    return F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("summary"), F.lit("")))


def fit(training: DataFrame) -> tuple[list[str], PipelineModel]:
    """Fit on rows with ``text`` and a known ``overall_sentiment_label``; returns (labels, model)."""
    indexer = StringIndexer(inputCol="overall_sentiment_label", outputCol="label").fit(training)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=100, regParam=0.001),
    ]
    return list(indexer.labels), Pipeline(stages=stages).fit(indexer.transform(training))


def classify(articles: DataFrame) -> DataFrame:
    """Train on the non-held-out articles and label every article.

    The articles are written to the run folder first, since each fitting step reads them.
    """
    path = f"{run_dir(articles.sparkSession, 'sentiment')}/texts"
    articles.select("symbol", "url", "news_id", "overall_sentiment_label", article_text(articles).alias("text"),
                    held_out(F.col("url")).alias("_held")).write.parquet(path)
    texts = articles.sparkSession.read.parquet(path)
    training = texts.where(~F.col("_held") & F.col("overall_sentiment_label").isin(SENTIMENT_LABELS))
    labels, model = fit(training)
    scored = model.transform(texts)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return to_label.transform(scored).select("symbol", "url", "news_id", "predicted_label")

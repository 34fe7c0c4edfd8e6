"""Quality classifier: which documents read like the ones people marked as good.

Hashed word unigrams and bigrams, symbols and repetitions included, feed a logistic regression trained with
follow-the-regularised-leader updates (see ``duesrecon.llm.ftrl``).  The language, the source and
the id of a document are never features.

Null and empty texts have no features and get the score of the bias alone.  With no labelled
rows every score is 0.5 and ``keep_good`` keeps every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.llm import ftrl
from duesrecon.llm.storage import corpus_table

SETTINGS = ftrl.Settings(gaps=(1,), repeats=True)
THRESHOLD = 0.7


def held_out() -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_quality(documents: DataFrame, labels: DataFrame, settings: ftrl.Settings = SETTINGS) -> ftrl.Model:
    """Train on the labelled documents that are not held out."""
    return ftrl.fit(documents, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")), settings)


def keep_good(documents: DataFrame, model: ftrl.Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored at least ``threshold``, all columns kept."""
    if not model.trained:
        return documents
    return ftrl.add_score(documents, model, "__quality").where(F.col("__quality") >= threshold).drop("__quality")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    documents = corpus_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = fit_quality(documents, corpus_table(spark, data_dir, "labels"))
    return ftrl.add_score(documents, model, columns=["doc_id"]).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

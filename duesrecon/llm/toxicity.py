"""Toxicity: scores every document by the insults and phrases in it.

FTRL-proximal logistic regression over hashed word unigrams, bigrams and skip-grams (pairs of
words with one or two words between them), and over word beginnings, so that an insult is known in
an inflection that was never labelled.  Each coordinate has its own learning rate and the L1
penalty sets most weights to zero, so the model that is sent to the tasks stays small (see
``duesrecon.llm.ftrl``).

Null and empty texts have no features and get the score of the bias alone.  With no labelled
rows every score is 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.llm import ftrl
from duesrecon.llm.storage import corpus_table

SETTINGS = ftrl.Settings(gaps=(1, 2, 3), stems=(4, 5))
THRESHOLD = 0.5


def held_out() -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, settings: ftrl.Settings = SETTINGS) -> ftrl.Model:
    """Train on the labelled documents that are not held out."""
    return ftrl.fit(documents, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")), settings)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted."""
    documents = corpus_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = fit_toxicity(documents, corpus_table(spark, data_dir, "labels"))
    return ftrl.add_score(documents, model, columns=["doc_id"]).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

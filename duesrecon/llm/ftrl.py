"""Logistic regression over hashed word features, trained with follow-the-regularised-leader.

Training uses a bounded sample of labelled documents: the ``sample_rows`` rows whose ids hash
lowest.  All tasks turn their part of the sample into features; one task then makes several passes
of FTRL-proximal updates over them (a learning rate per coordinate, L1 and L2 penalties).  The L1
penalty exceeds what a feature of a single document can gather in all passes, so chance features
keep weight zero.  The few other weights are what is sent to the tasks that score, at most
``2**bits`` of them however large the corpus is.

A document's score is the logistic function of a sparse dot product: the sum of the weights of
the distinct features that occur anywhere in its text, plus a bias.  The bias is fixed at the log-odds
of the labels in the sample, which is the best guess for a text without any known feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.llm.hashing import gram_features, text_tokens


@dataclass(frozen=True)
class Settings:
    """Feature and training parameters of a text classifier."""

    gaps: tuple[int, ...]
    stems: tuple[int, ...] = ()
    repeats: bool = False
    bits: int = 20
    sample_rows: int = 12_000
    passes: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1


@dataclass(frozen=True)
class Model:
    """Sparse weights; ``trained`` is false when there were no labelled rows to learn from."""

    index: np.ndarray
    weight: np.ndarray
    bias: float
    settings: Settings
    trained: bool = True


def _examples(texts: pa.Array, settings: Settings) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, distinct feature indexes)`` of every text."""
    for first, end, hashes, rows in text_tokens(texts, settings.stems):
        index, of = gram_features(hashes, rows, settings.gaps, settings.bits, settings.repeats)
        keys = np.unique((of - first) << settings.bits | index)
        cuts = np.searchsorted(keys, np.arange(end - first + 1, dtype=np.int64) << settings.bits)
        for i in range(end - first):
            yield first + i, keys[cuts[i] : cuts[i + 1]] & ((1 << settings.bits) - 1)


def _weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
    return -shrunk / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)


def ftrl_fit(examples: list[np.ndarray], labels: np.ndarray, s: Settings) -> tuple[np.ndarray, float]:
    """Dense weights after ``s.passes`` passes over the examples, and the bias."""
    z, n = np.zeros(1 << s.bits), np.zeros(1 << s.bits)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    order = np.random.default_rng(7)
    for _ in range(s.passes):
        for i in order.permutation(len(examples)):
            x = examples[i]
            zx, nx = z[x], n[x]
            w = _weights(zx, nx, s)
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
            g = p - labels[i]
            z[x] = zx + g - (np.sqrt(nx + g * g) - np.sqrt(nx)) / s.alpha * w
            n[x] = nx + g * g
    return _weights(z, n, s), bias


def fit(documents: DataFrame, labels: DataFrame, settings: Settings) -> Model:
    """Train on ``documents`` (doc_id, text) with ``labels`` (doc_id, label: 0 or 1).

    Rows with a null id or label are left out; a repeated id counts once, with its highest label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, x in _examples(b.column(2), settings):
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, 1), b.column(1).slice(i, 1), pa.array([x.astype(np.int32).tobytes()], pa.binary())], ["doc_id", "label", "features"]
                )

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        w, bias = ftrl_fit([np.frombuffer(x.as_py(), np.int32) for x in examples.column("features")], examples.column("label").to_numpy(), settings)
        at = np.flatnonzero(w)
        return pa.table({"bias": pa.array([bias]), "features": [at.astype(np.int32).tobytes()], "weights": [w[at].astype(np.float32).tobytes()]})

    fitted = (
        rows.mapInArrow(features, "doc_id bigint, label int, features binary")
        .groupBy()
        .applyInArrow(train, "bias double, features binary, weights binary")
        .first()
    )
    if fitted is None:
        return Model(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0, settings, False)
    return Model(np.frombuffer(fitted.features, np.int32), np.frombuffer(fitted.weights, np.float32), fitted.bias, settings)


def scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function giving the scores of an Arrow array of texts."""
    s = model.settings
    dense = np.zeros(1 << s.bits, np.float32)
    dense[model.index] = model.weight

    def score(texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), model.bias)
        for first, end, hashes, rows in text_tokens(texts, s.stems):
            index, of = gram_features(hashes, rows, s.gaps, s.bits, s.repeats)
            hit = dense[index] != 0
            keys = np.unique((of[hit] - first) << s.bits | index[hit])
            total[first:end] += np.bincount(keys >> s.bits, dense[keys & ((1 << s.bits) - 1)], end - first)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    return score


def add_score(documents: DataFrame, model: Model, name: str = "score", columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` of ``documents`` (default: all) and the score of its whole ``text`` as ``name``."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (columns or documents.columns) if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(sent.value)
        for b in batches:
            values = pa.array(score(b.column(b.schema.get_field_index("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*[b.column(b.schema.get_field_index(c)) for c in kept], values], [*kept, name])

    fields = [documents.schema[c] for c in kept]
    return documents.mapInArrow(run, T.StructType([*fields, T.StructField(name, T.DoubleType())]))

"""Hard negatives: rows of another label that lie nearly as close to an anchor as rows of its own.

Vectors are compared by their integer inner product.  For every anchor the closest rows of its own label
are its positives; for each of these, the closest rows of other labels whose score is within a given
range of the positive's are the negatives.  Both are exact searches over all rows.

Anchors go to all tasks in blocks of ``BLOCK_ANCHORS``, whatever their number, and are grouped into clusters
of similar directions.  For each cluster a task sorts its rows once, by an upper bound of their score with any
member: a row's angle to the cluster's centre, less the widest angle of a member, is the least angle
it can have to a member.  All members walk that shared list.  A member leaves it when the bound falls
below the last score it still needs, so no closer row can follow.

Rows without a label or a vector, or with a component that is null or not finite, take no part.  Shorter vectors
count as filled up with zeros.  An anchor's id stands for one anchor, the smallest of the rows that share it, and
is never among its positives.  Of equal scores the smaller id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.storage import corpus_table, materialize, new_folder

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these hundredths of the positive's.
RANGE = (30, 90)
BLOCK_ANCHORS = 4096
CLUSTER_ANCHORS = 64
ROWS_AT_ONCE = 8192
_STEP = 512
PAIRS = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVE_ROWS = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def usable(vectors: DataFrame) -> Column:
    """Whether a row has an id, a label and a vector of finite numbers."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """The components of a vector times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of floating-point numbers, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), size))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


def _directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.maximum(norms, 1e-300)[:, None], norms


def clusters(matrix: np.ndarray, rounds: int = 5) -> np.ndarray:
    """The cluster of each row: about ``CLUSTER_ANCHORS`` rows of similar direction."""
    units, _ = _directions(matrix)
    centres = units[:: max(1, CLUSTER_ANCHORS)].copy()
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres, sizes = _directions(sums)
        centres[sizes == 0] = units[0]
    return (units @ centres.T).argmax(axis=1)


@dataclass(frozen=True)
class Wants:
    """What a block of anchors looks for.  Each want is of one anchor: the ``k`` closest rows with a score from ``low``
    to ``high``, all of its label or, unless ``same_label``, all of others."""

    matrix: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class Search:
    """The closest rows so far for each want."""

    def __init__(self, wants: Wants) -> None:
        self.wants = wants
        # Sums of products below 2**53 are exact in floating point; larger vectors take whole numbers.
        self.largest = np.abs(wants.matrix).sum(axis=1).max(initial=0)
        self.least = wants.low.copy()
        self.found = np.zeros((3, 0), np.int64)  # want, score, id
        of = clusters(wants.matrix)
        self.groups = [np.flatnonzero(of[wants.anchor] == c) for c in np.unique(of[wants.anchor])]

    def add(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray) -> None:
        """Take rows into account."""
        wants, (units, norms) = self.wants, _directions(matrix)
        exact = self.largest * np.abs(matrix).max(initial=0) < 2**53
        for group in self.groups:
            anchors = wants.anchor[group]
            members, lengths = _directions(wants.matrix[anchors])
            centre = _directions(members.sum(axis=0, keepdims=True))[0][0]
            widest = np.arccos(np.clip(members @ centre, -1, 1)).max()
            angle = np.maximum(np.arccos(np.clip(units @ centre, -1, 1)) - widest, 0)
            # The margin covers the rounding of angles.
            bound = norms * np.minimum(np.cos(angle) + 1e-6, 1)
            order = np.argsort(-bound, kind="stable")
            walking = np.arange(len(group))
            for first in range(0, len(order), _STEP):
                # A negative bound weighs less for longer anchors, so it only ends the walk for the shortest.
                top = bound[order[first]]
                walking = walking[(top if top > 0 else 0) * lengths[walking] * (1 + 1e-9) + 1e-6 >= self.least[group[walking]]]
                if not len(walking):
                    break
                rows, who = order[first : first + _STEP], anchors[walking]
                different, place = np.unique(who, return_inverse=True)
                if exact:
                    scores = (wants.matrix[different] @ matrix[rows].T).astype(np.int64)
                else:
                    scores = wants.matrix[different].astype(np.int64) @ matrix[rows].T.astype(np.int64)
                self._keep(group[walking], who, scores[place], ids[rows], labels[rows])

    def _keep(self, want: np.ndarray, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        wants = self.wants
        good = (scores >= self.least[want][:, None]) & (scores <= wants.high[want][:, None])
        same = labels == wants.labels[anchor][:, None]
        good &= same & (ids != wants.ids[anchor][:, None]) if wants.same_label else ~same
        w, r = np.nonzero(good)
        if not len(w):
            return
        found = np.concatenate([self.found, np.stack([want[w], scores[w, r], ids[r]])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < wants.k]
        last = found[:, place == wants.k - 1]
        self.least[last[0]] = last[1]


def _closest(rows: DataFrame, wants: Wants) -> DataFrame:
    """``(want, id, score, place)``: the ``k`` closest of all rows for each want."""
    sent, size = rows.sparkSession.sparkContext.broadcast(wants), wants.matrix.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(sent.value)
        for b in batches:
            for at in range(0, b.num_rows, ROWS_AT_ONCE):
                part = b.slice(at, ROWS_AT_ONCE)
                search.add(part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2), size))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in search.found], ["want", "score", "id"])

    order = Window.partitionBy("want").orderBy(F.desc("score"), "id")
    found = rows.select("id", "label", "vector").mapInArrow(run, "want bigint, score bigint, id bigint")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wants.k)


def _mine_block(rows: DataFrame, anchors: pa.Table, size: int, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    matrix, everything = _matrix(anchors.column("vector").combine_chunks(), size), np.full(len(ids), np.iinfo(np.int64).max)
    near = _closest(rows, Wants(matrix, ids, labels, np.arange(len(ids)), -everything, everything, True, positives)).toArrow()
    anchor, positive, score = (near.column(c).to_numpy() for c in ("want", "id", "score"))
    # From the first to the last whole score within the range; below 0 there is none.
    low, high = -(-share[0] * score // 100), share[1] * score // 100
    spark = rows.sparkSession
    found = _closest(rows, Wants(matrix, ids, labels, anchor, low, high, False, negatives))
    pairs = spark.createDataFrame(pa.table([np.arange(len(anchor)), ids[anchor], positive, score], ["want", "anchor_id", "positive_id", "positive_score"]))
    joined = found.join(F.broadcast(pairs), "want")
    return joined.select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, share: tuple[int, int] = RANGE, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """The hard negatives of ``anchors`` among ``rows``; both have the columns id, label and vector of whole numbers.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    rows = materialize(rows.select("id", F.col("label").cast("bigint").alias("label"), F.transform("vector", lambda x: x.cast("double")).alias("vector")), "negatives-rows")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    once = anchors.groupBy("id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.transform("vector", lambda x: x.cast("double")).alias("vector"))).alias("a")).select("id", "a.*")
    blocks = 1 + once.count() // block_anchors
    dealt = materialize(once.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "negatives-anchors")
    folder = new_folder(spark, "negatives")
    spark.createDataFrame([], NEGATIVE_ROWS).write.parquet(f"{folder}/block=-1")
    for number in range(blocks):
        block = dealt.where(F.col("block") == number).toArrow()
        if block.num_rows:
            _mine_block(rows, block, size, positives, negatives, share).write.parquet(f"{folder}/block={number}")
    return spark.read.schema(NEGATIVE_ROWS).parquet(f"{folder}/block=*")


def mine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, a seventh of whose labels are first moved on by one."""
    table = corpus_table(spark, data_dir, "embeddings").toDF("id", "vector", "label")
    sound = table.where(usable(table))
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    rows = sound.select("id", label, whole_numbers("vector").alias("vector"))
    return mine(rows, rows.where("id % 100 = 0"))

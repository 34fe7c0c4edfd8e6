"""Ranked lexical search: the documents that score highest for each of a set of queries, exactly.

A query scores a document by the words they share.  A word weighs the more the fewer documents hold
it; its impact on a document grows with its count there and falls with the document's length.  All
scores are whole numbers, so equal scores are really equal.

The texts are read once for each block of queries, and only the words that some query holds are kept.
Each document then gets a sketch: its words are hashed to ``SLOTS`` places, each of which keeps the largest
impact that falls there.  Looking up a query's words in the sketches, for all queries and many documents at
once, gives upper bounds of the scores.  For each query the documents are rescored exactly in the order of
falling bounds, until no bound reaches the lowest of the best scores found.

Null texts have no words.  Documents that share an id are ranked each for itself; of equal scores the smaller
id comes first, null ids last.  Queries with the same id and text count once; different texts under one id
are answered together, each by its own ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.hashing import text_tokens
from duesrecon.llm.storage import corpus_table, materialize, new_folder

BEST = 20
SLOTS = 1024
BLOCK_BYTES = 4 << 20
DOCUMENTS_AT_ONCE = 2048
_RESCORED_AT_ONCE = 64
_NO_ID = np.iinfo(np.int64).max
FOUND = "query bigint, item_id bigint, doc_id bigint, score bigint"


def _counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, word, count)`` of the different words of every text, by row and word."""
    words, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, hashes, of in text_tokens(texts, words_only=True):
        words.append(hashes[0])
        rows.append(of)
    word, row = np.concatenate(words), np.concatenate(rows)
    order = np.lexsort((word, row))
    word, row = word[order], row[order]
    new = np.flatnonzero(np.diff(word, prepend=~word[:1]).astype(bool) | np.diff(row, prepend=-1).astype(bool))
    return row[new], word[new], np.diff(np.append(new, len(word)))


def _lists(rows: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    """One list of values for each of ``n`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def query_words(queries: DataFrame) -> DataFrame:
    """``(query, item_id, words, times)`` of the different ``queries`` (item_id, text); ``query`` is a hash of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, word, times = _counts(b.column(2))
            lists = [_lists(row, a, b.num_rows, pa.int64()) for a in (word.view(np.int64), times)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *lists], ["query", "item_id", "words", "times"])

    once = queries.select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text").dropDuplicates(["query"])
    return once.mapInArrow(run, "query bigint, item_id bigint, words array<bigint>, times array<bigint>")


@dataclass(frozen=True)
class Block:
    """A block of queries.  Query ``i`` holds ``words[at[j]]`` ``times[j]`` times, for j from ``cuts[i]`` to ``cuts[i + 1]``."""

    queries: np.ndarray
    item_ids: pa.Array
    words: np.ndarray
    at: np.ndarray
    times: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.combine_chunks()
        lists = rows.column("words").combine_chunks()
        words, at = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
        times = rows.column("times").combine_chunks().flatten().to_numpy()
        return cls(rows.column("query").to_numpy(), rows.column("item_id").combine_chunks(), words, at, times, cuts)


def matches(documents: DataFrame, words: np.ndarray) -> DataFrame:
    """``(doc_id, n, places, counts)``: each document's length and, of the sorted ``words``, those it holds."""
    sent = documents.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for b in batches:
            row, word, count = _counts(b.column(1))
            place = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
            held = known[place] == word if len(known) else np.zeros(len(word), bool)
            lists = [_lists(row[held], a[held], b.num_rows, pa.int32()) for a in (place, count)]
            lengths = np.bincount(row, count, b.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lengths), *lists], ["doc_id", "n", "places", "counts"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, places array<int>, counts array<int>")


class Ranking:
    """The best documents so far for each query of a block."""

    def __init__(self, block: Block, weights: np.ndarray, documents: int, words: int, k: int, slots: int) -> None:
        self.block, self.weights, self.documents, self.words, self.k, self.slots = block, weights, documents, words, k, slots
        queries = np.repeat(np.arange(len(block.queries)), np.diff(block.cuts))
        self.lookup = np.zeros((slots, len(block.queries)))
        np.add.at(self.lookup, (block.at % slots, queries), block.times)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block.queries)

    def add(self, rows: pa.RecordBatch) -> None:
        """Take a batch of documents, see :func:`matches`, into account."""
        ids, n = rows.column(0).fill_null(_NO_ID).to_numpy(), rows.column(1).to_numpy()
        places, counts = rows.column(2).flatten().to_numpy(), rows.column(3).flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(rows.column(2).value_lengths().to_numpy())
        of = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
        length = 75 + 25 * n[of] * self.documents // self.words
        impacts = self.weights[places] * (1_000_000_000 * counts // (1000 * counts + 12 * length))

        sketches = np.zeros((len(ids), self.slots))
        np.maximum.at(sketches, (of, places % self.slots), impacts)
        # Sums above 2**53 are rounded, so the bounds get a margin.
        bounds = (sketches @ self.lookup) * (1 + 1e-9)
        held = np.zeros(len(self.weights), np.int64)
        for q in range(len(self.block.queries)):
            mine = slice(self.block.cuts[q], self.block.cuts[q + 1])
            held[self.block.at[mine]] = self.block.times[mine]
            self._rescore(q, ids, bounds[:, q], ends, places, impacts, held)
            held[self.block.at[mine]] = 0

    def _rescore(self, q: int, ids: np.ndarray, bounds: np.ndarray, ends: np.ndarray, places: np.ndarray, impacts: np.ndarray, held: np.ndarray) -> None:
        """Score documents in the order of falling bounds until none can reach the best."""
        docs, scores = self.found[q]
        least = scores[-1] if len(scores) == self.k else 1
        order = np.flatnonzero(bounds >= least)
        order = order[np.argsort(-bounds[order], kind="stable")]
        for first in range(0, len(order), _RESCORED_AT_ONCE):
            if bounds[order[first]] < least:
                break
            rows = order[first : first + _RESCORED_AT_ONCE]
            starts = np.where(rows > 0, ends[rows - 1], 0)
            sizes = ends[rows] - starts
            entries = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            # A document above a bound of 0 holds a word, so no sum is empty.
            new = np.add.reduceat(impacts[entries] * held[places[entries]], np.cumsum(sizes) - sizes)
            good = new >= max(least, 1)
            docs, scores = np.concatenate([docs, ids[rows[good]]]), np.concatenate([scores, new[good]])
            best = np.lexsort((docs, -scores))[: self.k]
            docs, scores = docs[best], scores[best]
            least = scores[-1] if len(scores) == self.k else 1
        self.found[q] = docs, scores

    def rows(self) -> pa.RecordBatch:
        sizes = [len(d) for d, _ in self.found]
        of = np.repeat(np.arange(len(sizes)), sizes)
        docs, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*self.found, strict=True))
        arrays = [pa.array(self.block.queries[of]), self.block.item_ids.take(pa.array(of)), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)]
        return pa.RecordBatch.from_arrays(arrays, ["query", "item_id", "doc_id", "score"])


def _rank_block(documents: DataFrame, block: Block, k: int, slots: int) -> DataFrame:
    """The ``k`` best documents that each task finds for the queries of a block."""
    spark = documents.sparkSession
    held = materialize(matches(documents, block.words), "ranking-matches")
    total = held.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    found = held.select(F.explode("places").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n")).toArrow()
    holding = np.zeros(len(block.words), np.int64)
    holding[found.column("place").to_numpy()] = found.column("n").to_numpy()
    weights = np.array([floor(1000 * log((2 * total[0] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    sent = spark.sparkContext.broadcast((block, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*sent.value, total[0], max(total[1] or 0, 1), k, slots)
        for b in batches:
            for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE):
                ranking.add(b.slice(at, DOCUMENTS_AT_ONCE))
        yield ranking.rows()

    return held.where(F.size("places") > 0).mapInArrow(run, FOUND)


def rank(documents: DataFrame, queries: DataFrame, k: int = BEST, slots: int = SLOTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Queries are dealt into blocks of about ``block_bytes`` of text; each block is sent to all tasks.
    """
    spark = documents.sparkSession
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    words = materialize(query_words(queries).withColumn("block", F.pmod("query", F.lit(blocks))), "ranking-queries")
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    folder, columns = new_folder(spark, "ranking"), "item_id bigint, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/block=-1")
    for number in range(blocks):
        rows = words.where((F.col("block") == number) & (F.size("words") > 0)).toArrow()
        if rows.num_rows:
            best = _rank_block(documents, Block.of(rows), k, slots).withColumn("rank", F.row_number().over(place))
            best.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/block={number}")
    return spark.read.schema(columns).parquet(f"{folder}/block=*")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item: item_id, rank, doc_id, score."""
    return rank(corpus_table(spark, data_dir, "documents", ["doc_id", "text"]), corpus_table(spark, data_dir, "benchmark"))

"""Exact top-k search: the documents that BM25 ranks highest for each query.

Documents are indexed in shards of about ``SHARD_ROWS`` rows.  A shard's inverted index lists, for
every word, the rows that hold it and how often; rows are grouped into blocks of ``BLOCK_ROWS``.

Queries are answered shard by shard with block-max pruning.  The entries of rare words are few and
are summed first.  The ``COMMON_WORDS`` most frequent words hold most entries; for each block the
highest contribution of each of them is known, so the rare sums plus these give the block's bound.
Only blocks whose bound reaches the k-th best score so far get the common words summed, for all
queries at once as a product of matrices.  The best scores are carried from shard to shard within a
task, and each task returns ``k`` rows for a query.  Bounds never fall below a real score, so the
result is exact.

Word frequencies and lengths are counted over all shards, so scores from different shards compare and
the tasks' best rows merge into the exact overall best.  Tasks count the words of the queries.  The queries
are then dealt into groups of about ``QUERY_ROWS``, fewer if they hold many words: the counts of a group, at
most about ``QUERY_BYTES`` or those of one text, are sent to all shards, whatever the number of queries.

Words are lower-cased runs of letters and digits.  Queries without words and null texts find nothing
and are found by nothing; equal scores go by the smaller document id, null ids last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.hashing import text_tokens
from duesrecon.llm.storage import corpus_table, materialize, new_folder

K1, B = 1.2, 0.75
SHARD_ROWS = 4096
SHARD_BYTES = 16 << 20
BLOCK_ROWS = 64
QUERY_ROWS = 2000
QUERY_BYTES = 32 << 20
COMMON_WORDS = 256
_QUERIES_AT_ONCE = 256
SHARD = "doc_ids binary, lengths binary, words binary, starts binary, rows binary, counts binary"
QUERY_WORDS = "query_id bigint, words binary, counts binary"
_NO_ID = np.iinfo(np.int64).max


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, row, count)`` of every word of every text, by word and row."""
    words, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, hashes, of in text_tokens(texts, words_only=True):
        words.append(hashes[0])
        rows.append(of)
    word, row = np.concatenate(words), np.concatenate(rows)
    order = np.lexsort((row, word))
    word, row = word[order], row[order]
    new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (row[1:] != row[:-1])])[: len(word)])
    return word[new], row[new], np.diff(np.append(new, len(word)))


def _in_shards(batches: Iterator[pa.RecordBatch], shard_rows: int) -> Iterator[pa.Table]:
    """The rows of a partition in tables of ``shard_rows``, or fewer if their texts are long."""
    waiting: list[pa.RecordBatch] = []
    for b in batches:
        for at in range(0, b.num_rows, shard_rows):
            part = b.slice(at, shard_rows)
            if waiting and (sum(w.num_rows for w in waiting) + part.num_rows > shard_rows or sum(w.nbytes for w in waiting) > SHARD_BYTES):
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting)


def build_index(documents: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of ``documents`` (doc_id, text), its arrays as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_shards(batches, shard_rows):
            word, row, count = _word_counts(pa.concat_arrays(part.column(1).chunks))
            words, starts = np.unique(word, return_index=True)
            ids = part.column(0).fill_null(_NO_ID).to_numpy()
            lengths = np.bincount(row, count, part.num_rows).astype(np.float32)
            arrays = (ids.astype(np.int64), lengths, words, np.append(starts, len(word)).astype(np.int64), row.astype(np.int32), count.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], [f.split()[0] for f in SHARD.split(", ")])

    return materialize(documents.select("doc_id", "text").mapInArrow(run, SHARD), "search-index")


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every query (query_id, text) and how often it holds each, as bytes."""
    for part in _in_shards(batches, _QUERIES_AT_ONCE):
        word, row, count = _word_counts(pa.concat_arrays(part.column(1).chunks))
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(1, part.num_rows))
        columns = [pa.array([a.tobytes() for a in np.split(x[order], cuts)], pa.binary()) for x in (word, count.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(part.column(0).chunks), *columns], [f.split()[0] for f in QUERY_WORDS.split(", ")])


def _arrays(b: pa.RecordBatch, i: int) -> list[np.ndarray]:
    kinds = (np.int64, np.float32, np.uint64, np.int64, np.int32, np.int32)
    return [np.frombuffer(c[i].as_buffer(), kind) for c, kind in zip(b.columns, kinds, strict=True)]


def _document_counts(index: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many documents of all shards each of the sorted ``words`` occurs."""
    sent = index.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), np.int64)
        for b in batches:
            for i in range(b.num_rows):
                own, starts = np.frombuffer(b.column(0)[i].as_buffer(), np.uint64), np.frombuffer(b.column(1)[i].as_buffer(), np.int64)
                _, at, there = np.intersect1d(sent.value, own, assume_unique=True, return_indices=True)
                total[at] += np.diff(starts)[there]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = index.select("words", "starts").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(words), np.int64)
    counts[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return counts


@dataclass(frozen=True)
class Queries:
    """A group of queries.  ``at`` and ``times`` give the places in ``words`` of each query's words and how
    often the query holds them; query ``i`` has those from ``cuts[i]`` to ``cuts[i + 1]``."""

    ids: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    common: np.ndarray
    at: np.ndarray
    times: np.ndarray
    cuts: np.ndarray

    def common_counts(self) -> np.ndarray:
        """How often each query holds each common word."""
        place = np.full(len(self.words), -1)
        place[self.common] = np.arange(len(self.common))
        query, column = np.repeat(np.arange(len(self.ids)), np.diff(self.cuts)), place[self.at]
        counts = np.zeros((len(self.ids), len(self.common)))
        counts[query[column >= 0], column[column >= 0]] = self.times[column >= 0]
        return counts


class BestRows:
    """The best rows of the shards searched so far, for each query of a group."""

    def __init__(self, queries: Queries, k: int, mean_length: float) -> None:
        self.queries, self.k, self.mean_length = queries, k, mean_length
        self.counts = queries.common_counts()
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries.ids)
        # The k-th best score of each query; a row without any word of the query never counts.
        self.least = np.full(len(queries.ids), float(np.finfo(np.float32).tiny))

    def search(self, shard: list[np.ndarray]) -> None:
        """Take the rows of a shard into account."""
        doc_ids, lengths, own, starts, rows, counts = shard
        blocks = -(-len(doc_ids) // BLOCK_ROWS)
        _, at, there = np.intersect1d(self.queries.words, own, assume_unique=True, return_indices=True)
        sizes = np.diff(starts)[there]
        entries = _ranges(starts[there], sizes)
        row, tf = rows[entries].astype(np.int64), counts[entries]
        gain = np.repeat(self.queries.weights[at], sizes) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[row] / self.mean_length))

        column = np.full(len(self.queries.words), -1)
        column[self.queries.common] = np.arange(len(self.queries.common))
        of = np.repeat(column[at], sizes)
        common = np.zeros((blocks, len(self.queries.common), BLOCK_ROWS))
        common[row[of >= 0] // BLOCK_ROWS, of[of >= 0], row[of >= 0] % BLOCK_ROWS] = gain[of >= 0]
        highest = common.max(axis=2, initial=0).T

        # Where the entries of each rare word stand; other words have none.
        first, size = np.zeros(len(self.queries.words), np.int64), np.zeros(len(self.queries.words), np.int64)
        first[at], size[at] = np.cumsum(sizes) - sizes, sizes
        size[self.queries.common] = 0
        for a in range(0, len(self.queries.ids), _QUERIES_AT_ONCE):
            chosen = range(a, min(a + _QUERIES_AT_ONCE, len(self.queries.ids)))
            scores = np.stack([self._rare_sums(q, first, size, row, gain, blocks * BLOCK_ROWS) for q in chosen]).astype(np.float64)
            self._add_common(scores, slice(a, chosen.stop), common, highest)
            for q, found in zip(chosen, scores, strict=True):
                self._keep(q, doc_ids, found[: len(doc_ids)])

    def _rare_sums(self, q: int, first: np.ndarray, size: np.ndarray, row: np.ndarray, gain: np.ndarray, rows: int) -> np.ndarray:
        mine = slice(self.queries.cuts[q], self.queries.cuts[q + 1])
        words = self.queries.at[mine]
        entries = _ranges(first[words], size[words])
        return np.bincount(row[entries], gain[entries] * np.repeat(self.queries.times[mine], size[words]), rows)

    def _add_common(self, scores: np.ndarray, chosen: slice, common: np.ndarray, highest: np.ndarray) -> None:
        """Add what common words contribute, in the blocks that can hold one of the best rows."""
        counts, least = self.counts[chosen], self.least[chosen]
        if scores.shape[1] >= self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        by_block = scores.reshape(len(scores), -1, BLOCK_ROWS)
        # The margin covers the rounding of the sums.
        bound = (by_block.max(axis=2, initial=0) + counts @ highest) * (1 + 1e-6)
        reached = bound >= least[:, None]
        for block in np.flatnonzero(reached.any(axis=0)):
            q = np.flatnonzero(reached[:, block])
            by_block[q, block] += counts[q] @ common[block]

    def _keep(self, q: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        # Sums of the same words in another order differ in their last digits; rounded, they tie.
        scores = scores.astype(np.float32).astype(np.float64)
        least = self.least[q]
        if len(scores) >= self.k:
            least = max(least, np.partition(scores, -self.k)[-self.k])
        new = np.flatnonzero(scores >= least)
        if len(new):
            docs, values = (np.concatenate(x) for x in zip(self.found[q], (doc_ids[new], scores[new]), strict=True))
            order = np.lexsort((docs, -values))[: self.k]
            self.found[q] = docs[order], values[order]
            if len(order) == self.k:
                self.least[q] = values[order[-1]]

    def rows(self) -> pa.RecordBatch:
        """``(query, query_id, doc_id, score)`` of the best rows; ``query`` is the place of the query in its group."""
        docs, scores = (np.concatenate(x) for x in zip(*self.found, strict=True))
        query = np.repeat(np.arange(len(self.found), dtype=np.int32), [len(d) for d, _ in self.found])
        columns = [pa.array(query), pa.array(self.queries.ids[query]), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, ["query", "query_id", "doc_id", "score"])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges with the given starts and sizes, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = QUERY_ROWS, common_words: int = COMMON_WORDS) -> DataFrame:
    """``(query_id, doc_id, rank, score)``: the ``k`` best documents for every row of ``queries`` (query_id, text).

    Rows that share an id are queries of their own, each with its own ranks.
    """
    spark = index.sparkSession
    total = index.select("lengths").mapInArrow(_shard_totals, "n bigint, words double").agg(F.sum("n"), F.sum("words")).first()
    documents, mean_length = total[0] or 0, (total[1] or 0.0) / max(total[0] or 0, 1) or 1.0
    known = queries.where(F.col("query_id").isNotNull()).select("query_id", "text").mapInArrow(_query_words, QUERY_WORDS)
    # The numbers are written once, so every later read deals the queries alike.
    counted = materialize(known.withColumn("number", F.xxhash64(F.monotonically_increasing_id())), "search-queries")
    rows, size = counted.agg(F.count("*"), F.sum(F.octet_length("words") + F.octet_length("counts"))).first()
    groups = max(-(-rows // query_rows), -(-(size or 0) // QUERY_BYTES))
    folder, columns = new_folder(spark, "search-results"), "query_id bigint, doc_id bigint, rank int, score double"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/part=-1")
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    for number in range(groups):
        part = counted.where(F.pmod("number", F.lit(groups)) == number).drop("number").toArrow()
        if part.num_rows:
            found = _search_group(index, part, k, documents, mean_length, common_words).withColumn("rank", F.row_number().over(place))
            found.where(F.col("rank") <= k).select("query_id", "doc_id", "rank", "score").write.parquet(f"{folder}/part={number}")
    return spark.read.schema(columns).parquet(f"{folder}/part=*")


def _shard_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(b.num_rows):
            lengths = np.frombuffer(b.column(0)[i].as_buffer(), np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([len(lengths)]), pa.array([lengths.sum(dtype=np.float64)])], ["n", "words"])


def _search_group(index: DataFrame, queries: pa.Table, k: int, documents: int, mean_length: float, common_words: int) -> DataFrame:
    """The ``k`` best rows that each task finds for the queries of a group, see ``QUERY_WORDS``."""
    own = [np.frombuffer(x.as_buffer(), np.uint64) for x in queries.column("words")]
    times = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in queries.column("counts")])
    words, at = np.unique(np.concatenate(own), return_inverse=True)
    held = _document_counts(index, words)
    weights = np.log(1 + (documents - held + 0.5) / (held + 0.5))
    cuts = np.cumsum([0, *map(len, own)])
    common = np.argsort(-held, kind="stable")[:common_words]
    sent = index.sparkSession.sparkContext.broadcast(Queries(queries.column("query_id").to_numpy(), words, weights, common, at, times, cuts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(sent.value, k, mean_length)
        for b in batches:
            for i in range(b.num_rows):
                best.search(_arrays(b, i))
        yield best.rows()

    return index.mapInArrow(run, "query int, query_id bigint, doc_id bigint, score double")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to every hundredth document, its whole text being the query.

    Columns: query_id, doc_id, rank, score.  The query's own document is among those searched.
    """
    documents = corpus_table(spark, data_dir, "documents", ["doc_id", "text"])
    queries = documents.where(F.col("doc_id") % 100 == 0).withColumnRenamed("doc_id", "query_id")
    return search(build_index(documents), queries)

"""Language-model scoring: how much more a document reads like a target corpus than like all text.

Two word-bigram models count every word and every pair of neighbouring words, the bounds of a text
included.  The target model counts the texts marked as target, the background model every text; the
background counts are scaled to the size of the target, so that both models are smoothed alike.  A
document's score is the mean over its words of the background model's loss minus the target model's
loss: the cross-entropy difference.  Positive scores mean that the target model predicts the text better.
A document is scored by models of all other texts: its own words and pairs are taken out of both, so the
score tells what a text is like and not whether it was marked.

Texts are dealt into portions of about ``PORTION_BYTES``.  Each portion sends its distinct words and
pairs, as 64-bit hashes with their counts, to tasks that each add up one range of hashes over all
portions and send the sums back.  So no machine holds the counts of the whole corpus.  A portion sends
nothing to ranges of which it has no hash, so what is sent never outgrows the words and pairs of the texts.

Null and empty texts consist of their bounds alone and are scored by them.  Without target texts
every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.llm.hashing import mix
from duesrecon.llm.storage import corpus_table

PRIOR_WEIGHT = 50.0
PORTION_BYTES = 8 << 20
BROADCAST_IDS = 2_000_000
# White space, which no word holds, stands for the bounds of texts.
_BOUND = " "
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_ONE = np.uint64(1)
COUNTS = "part int, portion int, gaps binary, background binary, target binary"
TOTALS = "portion int, part int, background binary, target binary"


def _hashes(words: list[str]) -> np.ndarray:
    """Words as even hashes; those of pairs are odd."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) & ~_ONE


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(distinct grams, places, lengths)``: the sorted hashes of the words and pairs of all texts.

    The first half of the places tells where each word stands among the distinct grams, the second half
    where the pair that it ends stands.  Each text has as many words as ``lengths`` says, its end included.
    """
    flat, lengths = [_BOUND], []
    for text in texts.to_pylist():
        words = (text or "").lower().split()
        flat += words
        flat.append(_BOUND)
        lengths.append(len(words) + 1)
    words = _hashes(flat)
    pairs = mix(words[:-1] * _PAIR + words[1:]) | _ONE
    return *np.unique(np.concatenate([words[1:], pairs]), return_inverse=True), np.array(lengths, np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest bytes first: the others are mostly zeros, which Spark compresses away."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, background, target)``: how often each model counts each word of a batch."""
    for b in batches:
        texts = [_hashes([*(text.as_py() or "").lower().split(), _BOUND]) for text in b.column("text")]
        if texts:
            words, places = np.unique(np.concatenate(texts), return_inverse=True)
            lengths = [len(t) for t in texts]
            counts = [np.bincount(places, np.repeat(b.column(c).to_numpy(zero_copy_only=False), lengths), len(words)) for c in ("counted", "target")]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)], ["word", "background", "target"])


def _model_sizes(rows: DataFrame) -> tuple[int, int, int]:
    """How many different words both models share, and how many words each of them counts."""
    words = rows.select("text", "counted", "target").mapInArrow(_batch_words, "word bigint, background bigint, target bigint")
    each = words.groupBy("word").agg(F.sum("background").alias("background"), F.sum("target").alias("target")).where("background > 0")
    vocabulary, background, target = each.agg(F.count("*"), F.sum("background"), F.sum("target")).first()
    return vocabulary, background or 0, target or 0


def _portion_counts(bits: int, rows: pa.Table) -> pa.Table:
    """What a portion counts for each model, cut into the ranges of hashes that share their first ``bits`` bits."""
    grams, places, lengths = _grams(rows.column("text"))
    counts = [np.bincount(places, np.tile(np.repeat(rows.column(c).to_numpy(), lengths), 2), len(grams)) for c in ("counted", "target")]
    parts, starts = np.unique((grams >> _ONE) >> np.uint64(63 - bits), return_index=True)
    ranges = [slice(*cut) for cut in zip(starts, [*starts[1:], len(grams)], strict=True)]
    # Of sorted hashes the gaps are sent, which are shorter.
    gaps = [_pack(np.diff(grams[r], prepend=np.uint64(0))) for r in ranges]
    columns = [pa.array(c, pa.binary()) for c in (gaps, *([_pack(a[r]) for r in ranges] for a in counts))]
    portion = pa.array(np.full(len(parts), rows.column("portion")[0].as_py(), np.int32))
    return pa.table([pa.array(parts.astype(np.int32)), portion, *columns], [f.split()[0] for f in COUNTS.split(", ")])


def _add_up(rows: pa.Table) -> pa.Table:
    """The counts of one range of hashes over all portions, for each portion in the order of its own grams."""
    own = [np.cumsum(_unpack(x), dtype=np.uint64) for x in rows.column("gaps")]
    grams, places = np.unique(np.concatenate(own), return_inverse=True)
    totals = [np.bincount(places, np.concatenate([_unpack(x) for x in rows.column(c)]), len(grams)) for c in ("background", "target")]
    cuts = np.cumsum([len(g) for g in own])[:-1]
    columns = [pa.array([_pack(a) for a in np.split(t[places], cuts)], pa.binary()) for t in totals]
    return pa.table([rows.column("portion"), rows.column("part"), *columns], [f.split()[0] for f in TOTALS.split(", ")])


def _own_counts(places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often the text of each word or pair holds it."""
    row = np.tile(np.repeat(np.arange(len(lengths)), lengths), 2)
    _, which, times = np.unique(row * (places.max(initial=0) + 1) + places, return_inverse=True, return_counts=True)
    return times[which]


def _losses(counts: np.ndarray, before: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
    """The loss of every word after the one before it, smoothed towards how frequent the word is.

    ``counts`` has those of all words, then those of the pairs that they end; ``before`` is the place of the
    word before each, and ``words`` the model's size.
    """
    word, pair = counts.reshape(2, -1)
    frequent = (word + 1) / (words + vocabulary)
    return -np.log((pair + PRIOR_WEIGHT * frequent) / (word[before] + PRIOR_WEIGHT))


def _portion_scores(model_sizes: tuple[int, int, int], rows: pa.Table, totals: pa.Table) -> pa.Table:
    """``(doc_id, words, score)`` of the rows of a portion that are to be scored, by the other texts alone."""
    rows = rows.combine_chunks()
    _, places, lengths = _grams(rows.column("text"))
    totals = totals.sort_by("part")
    vocabulary, all_words, target_words = model_sizes
    own, counts, sizes = _own_counts(places, lengths), [], []
    for name, flag, words in (("background", "counted", all_words), ("target", "target", target_words)):
        inside = np.repeat(rows.column(flag).to_numpy().astype(np.int64), lengths)
        total = np.concatenate([_unpack(x) for x in totals.column(name)]).astype(np.int64)
        counts.append(total[places] - own * np.tile(inside, 2))
        sizes.append(words - inside * np.repeat(lengths, lengths))
    # Without other target texts there is nothing to compare with.
    known = sizes[1] > 0
    scale = np.where(known, sizes[1] / np.maximum(sizes[0], 1), 0)
    # A text begins with the same bound that ends it.
    starts, before = np.cumsum(lengths) - lengths, np.arange(lengths.sum()) - 1
    before[starts] = starts + lengths - 1
    difference = _losses(counts[0] * np.tile(scale, 2), before, sizes[1], vocabulary) - _losses(counts[1], before, sizes[1], vocabulary)
    scores = np.add.reduceat(np.where(known, difference, 0), starts) / lengths
    return pa.table([rows.column("doc_id"), pa.array(lengths - 1), pa.array(scores)], ["doc_id", "words", "score"]).filter(rows.column("scored"))


def compare(rows: DataFrame) -> DataFrame:
    """``(doc_id, words, score)`` of the ``scored`` rows, by models of the ``counted`` and the ``target`` rows.

    ``rows`` has the columns doc_id, text, counted, target and scored; the last three are never null.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + size // PORTION_BYTES
    bits, model_sizes = (portions - 1).bit_length(), _model_sizes(rows)
    dealt = rows.select("doc_id", "text", "counted", "target", "scored", F.pmod(F.xxhash64("doc_id", "text"), F.lit(portions)).cast("int").alias("portion"))

    def count(portion: pa.Table) -> pa.Table:
        return _portion_counts(bits, portion)

    def score(portion: pa.Table, totals: pa.Table) -> pa.Table:
        return _portion_scores(model_sizes, portion, totals)

    totals = dealt.groupBy("portion").applyInArrow(count, COUNTS).groupBy("part").applyInArrow(_add_up, TOTALS)
    return dealt.groupBy("portion").cogroup(totals.groupBy("portion")).applyInArrow(score, "doc_id bigint, words bigint, score double")


def fit(documents: DataFrame) -> DataFrame:
    """The texts that both models count, from ``documents`` (text, target), as :func:`add_difference` takes them."""
    target = F.coalesce("target", F.lit(False)).alias("target")
    return documents.select(F.lit(None).cast("bigint").alias("doc_id"), "text", F.lit(True).alias("counted"), target, F.lit(False).alias("scored"))


def add_difference(documents: DataFrame, models: DataFrame) -> DataFrame:
    """``(doc_id, words, score)`` of ``documents`` (doc_id, text), by models of other texts, see :func:`fit`."""
    return compare(models.unionByName(documents.select("doc_id", "text", F.lit(False).alias("counted"), F.lit(False).alias("target"), F.lit(True).alias("scored"))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those marked as good than like all: doc_id, words, score."""
    documents = corpus_table(spark, data_dir, "documents", ["doc_id", "text"])
    good = corpus_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(True))
    # While the ids are few, sending them to the texts spares shuffling the texts.
    good = F.broadcast(good) if good.count() <= BROADCAST_IDS else good
    marked = documents.join(good, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    return compare(marked.withColumns({"counted": F.lit(True), "scored": F.lit(True)}))

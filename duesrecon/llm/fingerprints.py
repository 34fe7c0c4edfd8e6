"""Document fingerprints: short signatures that agree as often as the texts share their words.

A text is the bag of its lower-cased words, each weighted by how often it occurs.  Its fingerprint
holds ``SAMPLES`` words drawn by consistent weighted sampling.  For each draw a word has three random
numbers of its own, taken from its hash: two from the gamma distribution of shape 2 and one uniform.
They give the word a key that falls as its weight grows, and the smallest key of a text wins the draw.
Two texts draw the same with a probability equal to their generalised Jaccard similarity: the sum of
the smaller weights of all words over the sum of the larger ones.

Only built-in expressions run: words are counted by one aggregate and the smallest keys found by
another, both where the rows of a text already are.  Once in hundreds of millions of draws no word of a
text comes near enough to win; the draw then has a fixed value, the same for equal texts.

Null texts count as empty.  Texts without words share one fingerprint and are alike.  Rows that agree in
id and text are returned as often as they come; rows without an id stand before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.storage import corpus_table, materialize

SAMPLES = 48
DRAWS_AT_ONCE = 8
REACH = 20.0
RANGE_ROWS = 1_000_000


def _uniform(bits: Column, first: int, size: int) -> Column:
    """A number between 0 and 1, never either, from ``size`` bits of a hash."""
    return (F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << size) - 1)) + F.lit(0.5)) * F.lit(2.0**-size)


def draw_key(term: str, log_weight: str, share: str, draw: Column) -> Column:
    """The logarithm of a term's key in one draw; equal keys mean the same term at the same level of weight.

    Keys are exponentially distributed: the smallest of a text is about 1 by its number of words.  A term
    whose key is surely over ``REACH`` times that gets none, which saves most logarithms.
    """
    one, two = F.xxhash64(term, draw), F.xxhash64(draw, term)
    # Logarithms of products of two uniform numbers have the gamma distribution of shape 2.
    rate, size = _uniform(one, 0, 21) * _uniform(one, 21, 21), _uniform(two, 0, 32) * _uniform(two, 32, 32)
    shift = _uniform(one, 42, 22)
    # The key depends on the level alone, not on the weight within it, so that equal levels give equal keys.
    level = F.floor(shift - F.col(log_weight) / F.ln(rate))
    key = F.ln(-F.ln(size)) + F.ln(rate) * (level - shift + F.lit(1.0))
    return F.when((F.lit(1.0) - size) * rate <= F.col(share) * F.lit(REACH), key)


def fingerprints(rows: DataFrame, keys: list[str], texts: list[str], samples: int = SAMPLES) -> DataFrame:
    """``(keys..., texts...)``: the fingerprint, an array of integers, of each of the named text columns.

    The keys name a row.  Where ``rows`` is already partitioned by some of the keys, nothing is shuffled.
    """
    split = F.array(*[F.split(F.lower(c), r"[\x20\x09-\x0D]+") for c in texts])
    pieces = rows.select(*keys, F.posexplode(split).alias("of", "words"))
    words = pieces.select(*keys, "of", F.size("words").alias("total"), F.explode("words").alias("word"))
    # The empty piece before leading white space is no word: the logarithm of its weight is null, and so is its key.
    weight = F.count_if(F.col("word") != "")
    counted = words.groupBy(*keys, "of", "total", F.xxhash64("word").alias("term")).agg(F.ln(weight).alias("log_weight"), (weight / F.col("total")).alias("share"))
    # A few draws for each row keep the generated code small enough to be compiled.
    dealt = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1), F.lit(DRAWS_AT_ONCE))).alias("first"))
    drawn = [F.min(draw_key("term", "log_weight", "share", F.col("first") + k)).alias(f"d{k}") for k in range(DRAWS_AT_ONCE)]
    least = dealt.groupBy(*keys, "of", "first").agg(*drawn)
    short = F.array(*[F.xxhash64(f"d{k}").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int") for k in range(DRAWS_AT_ONCE)])
    whole = [F.flatten(F.sort_array(F.collect_list(F.when(F.col("of") == i, F.struct("first", short.alias("s")))))["s"]).alias(c) for i, c in enumerate(texts)]
    return least.groupBy(*keys).agg(*whole)


def likeness(one: str, other: str) -> Column:
    """The share of draws in which two fingerprints agree: an estimate of how alike their texts are."""
    agree = F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return agree / F.size(one)


def hex_digits(fingerprint: str) -> Column:
    """A fingerprint as text, eight hex digits for each draw."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def following(rows: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``(doc_id, key, next_id, next_key, copies)``: the row after each different row, by id and key; the last one meets the first.

    The rows are sorted in ranges of about ``range_rows``; only the first row of each range is compared
    with those of other ranges.
    """
    found = materialize(rows.groupBy("doc_id", "key").agg(F.count(F.lit(1)).alias("copies")), "following-keys")
    ranges = 1 + found.count() // range_rows
    dealt = found.repartitionByRange(ranges, F.col("doc_id").asc_nulls_first(), "key").withColumn("range", F.spark_partition_id())
    dealt = materialize(dealt, "following-ranges")
    row, order = F.struct("doc_id", "key"), [F.col("doc_id").asc_nulls_first(), F.col("key")]
    # A null id sorts first in structs too.
    firsts = dealt.groupBy("range").agg(F.min(row).alias("first"))
    over = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(over), F.first("first").over(over)).alias("after"))
    pair = F.coalesce(F.lead(row).over(Window.partitionBy("range").orderBy(*order)), F.col("after"))
    joined = dealt.join(F.broadcast(after), "range").withColumn("next", pair)
    return joined.select("doc_id", "key", F.col("next.doc_id").alias("next_id"), F.col("next.key").alias("next_key"), "copies")


def edited_texts(documents: DataFrame, order: DataFrame) -> DataFrame:
    """``(key, number, text, edited)``: each text beside itself with its second half replaced by the start of the next.

    ``documents`` has the columns key, number and text, ``order`` those columns of both rows.
    """
    begins = order.select(F.col("next_key").alias("key"), F.col("next_number").alias("number"), F.col("key").alias("to_key"), F.col("number").alias("to_number"), "half")
    starts = documents.join(begins, ["key", "number"]).select(F.col("to_key").alias("key"), F.col("to_number").alias("number"), "half", F.expr("substring(text, 1, half)").alias("start"))
    kept = F.expr("substring(text, 1, length(text) - half)")
    return documents.join(starts, ["key", "number"]).select("key", "number", "text", F.concat(kept, "start").alias("edited"))


def compare_with_edits(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text) beside those of their edited texts and of the next documents.

    The edited text has the last half of the characters replaced by as many from the start of the next
    document.  Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    # The hash tells rows without an id from those with id 0.
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("doc_id", F.lit(0)).alias("number"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.select("key", "number", "text").dropDuplicates(["key", "number"])
    lengths = rows.select("key", "number", F.length("text").alias("n_chars")).distinct()
    order = following(rows.select("doc_id", "key")).withColumns({"number": F.coalesce("doc_id", F.lit(0)), "next_number": F.coalesce("next_id", F.lit(0))})
    order = materialize(order.join(lengths, ["key", "number"]).withColumn("half", F.floor(F.col("n_chars") / 2).cast("int")), "fingerprint-order")
    both = edited_texts(texts, order)
    named = both.withColumn("edited_sha256", F.sha2("edited", 256))
    drawn = materialize(fingerprints(named, ["key", "number", "edited_sha256"], ["text", "edited"], samples), "fingerprints")
    after = drawn.select(F.col("key").alias("next_key"), F.col("number").alias("next_number"), F.col("text").alias("next_text"))
    joined = order.join(drawn, ["key", "number"]).join(after, ["next_key", "next_number"])
    once = joined.select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        "edited_sha256",
        hex_digits("text").alias("fingerprint"),
        hex_digits("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"),
        likeness("text", "next_text").alias("near_next"),
        "copies",
    )
    return once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit, see :func:`compare_with_edits`."""
    return compare_with_edits(corpus_table(spark, data_dir, "documents", ["doc_id", "text"]))

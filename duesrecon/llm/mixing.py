"""Mixing sources to target weights: how often each document is taken so that sources keep their shares.

Every row gets a random but repeatable key, a hash of its id and text.  Within its source the rows
stand in the order of their keys, and a prefix sum of their word counts gives each row the place
where its words begin.  A source's target is then cut exactly: whole passes over the source as often
as the target holds it, and a last pass up to the word where the target is reached.

The prefix sums are distributed: the keys of a source fall into ``BUCKETS`` ranges, whose totals are
summed first; each range is then sorted and summed by itself, starting from the total before it.  A
source that holds most rows is thus spread over as many tasks as there are ranges.

Null texts have size 0 and are never taken.  A null source is a source of its own and comes last.
Identical rows are interchangeable: which of them lies before a cut is not defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.storage import corpus_table, materialize

BUCKETS = 4096
MAX_PASSES = 3


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in order of their code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", "source_size", (place % cycle + 1).cast("double").alias("weight"))


def targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): its share of all words by weight.

    No target exceeds ``max_passes`` times its source; what is above goes to the others by weight.
    Sources reach that limit in the order of size over weight, so the shares follow from one running
    sum over the sources in that order: the first source that stays below the limit, and all after
    it, divide what the ones before it leave.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = F.col("source_size") * max_passes
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shares = sources.withColumn("share", rest / weights).withColumn("open", F.col("share") * F.col("weight") <= limit)
    common = F.first(F.when(F.col("open"), F.col("share")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(common * F.col("weight"), limit).cast("double")
    return shares.select("source", "source_size", "weight", F.least(target, limit.cast("double")).alias("target"))


def mix(rows: DataFrame, planned: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """What the mix takes of ``rows`` (source, size, key and any others), by the plan from :func:`targets`.

    Adds ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``copies``: how often the
    whole row is taken when texts are not cut, the last pass counting if it reaches half of the row.
    """
    bucket = F.shiftrightunsigned(F.col("key"), 64 - (buckets - 1).bit_length()).cast("int")
    dealt = rows.withColumn("bucket", bucket)
    place = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("in_bucket").over(place.partitionBy("source")), F.lit(0)).alias("bucket_start"))
    plan = planned.select(F.col("source").alias("p"), "source_size", "target")
    starts = sums.join(plan, F.col("s").eqNullSafe(F.col("p"))).drop("p")
    within = Window.partitionBy("source", "bucket").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bucket_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = dealt.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).withColumn("start", start)
    words = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("bigint")
    last = F.least(F.greatest(words - passes * F.col("source_size") - F.col("start"), F.lit(0)), F.col("size"))
    return placed.select(
        *rows.columns,
        "source_size",
        "target",
        (passes * F.col("size") + last).alias("taken"),
        (passes + F.when((F.col("size") > 0) & (2 * last >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
    )


def _planned_mix(rows: DataFrame) -> DataFrame:
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix(rows, targets(cycling_weights(sources)))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, whole: a row taken in several passes comes several times.

    The columns are those of ``documents``.  A row is named by its id, source and the hash of its
    text, so rows that agree in all three are taken equally often.
    """
    key = F.xxhash64("doc_id", "text")
    rows = documents.select("doc_id", "source", word_count().alias("size"), key.alias("key"))
    found = _planned_mix(materialize(rows, "mixing-sizes")).where("copies > 0")
    copies = found.groupBy("key", "source").agg(F.min("copies").alias("copies"))
    # The columns of the documents stay packed beside those of the plan, so no names can clash.
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), key.alias("row_key"), F.col("source").alias("row_source"))
    joined = packed.join(copies, (F.col("row_key") == F.col("key")) & F.col("row_source").eqNullSafe(F.col("source")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken, copies."""
    documents = corpus_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    rows = materialize(documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("key")), "mixing-sizes")
    return _planned_mix(rows).select("doc_id", "size", "source_size", "target", "taken", "copies")

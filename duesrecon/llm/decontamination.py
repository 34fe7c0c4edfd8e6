"""Benchmark decontamination: documents that hold a benchmark item, also with other numbers or names.

Texts are turned into templates: numbers, capitalised words and units after a number each become a
placeholder of their kind; the rest is lower-cased and loses its punctuation.  Any capitalised word may
be a name, also the first of a sentence.
Windows of ``WINDOW_WORDS`` template words are hashed, and the windows of all documents are joined
with those of the benchmark.  A document holds an item when at least ``MIN_SHARE`` of the item's
distinct windows occur in it.

The windows of plain words, without placeholders, are compared in the same way: a document that holds
``MIN_SHARE`` of them is a near copy and is reported whatever its values are.  Of other documents the
fillings of the placeholders are compared: a value that comes several times in the item must have one
and the same counterpart in the document.  A text that shares only the form, with fillings at odds, is
not reported.

Items of fewer than ``SHORT_WORDS`` words form one plain window of all their words, which is looked for
anywhere in the documents.  Items of fewer than ``TELLING_WORDS`` words, such as "Yes", say too little for that:
only a document of just these words holds them.  Null and empty texts hold nothing and are held by nothing.
Benchmark rows that share an ``item_id`` count as one item; documents are told apart by id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.llm.storage import corpus_table, materialize

WINDOW_WORDS = 5
MIN_SHARE = 0.8
SHORT_WORDS = 9
TELLING_WORDS = 3
BROADCAST_WINDOWS = 1_000_000
# Units of measure, time and currency that can follow a number.
UNITS = "mm|cm|m|km|in|ft|yd|mi|mile|miles|mg|g|kg|lb|lbs|oz|ml|l|s|sec|min|h|hr|hours|days|weeks|years|usd|eur|gbp|dollars|euros|percent|mph|kmh|hz|w|kw|v"
# Characters for private use stand for the kinds of placeholders.
NAME, UNIT, NUMBER = "\ue000", "\ue001", "\ue002"
_WORD = r"[\p{L}\p{N}_]"
_BETWEEN = rf"[^\p{{L}}\p{{N}}_{NAME}{UNIT}{NUMBER}]+"


def marked_text(text: str) -> Column:
    """The text in lower case with a mark before every name and unit; ``1,000.5`` becomes one word."""
    out = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?<!{_WORD})", NAME)
    out = F.regexp_replace(out, r"(\d)[.,](?=\d)", "$1_")
    return F.lower(F.regexp_replace(out, rf"(?i)(\d) ?(?=(?:{UNITS})\b)", f"$1 {UNIT}"))


def words(marked: Column) -> Column:
    """The words of a marked text, placeholders included."""
    return F.filter(F.split(marked, _BETWEEN), lambda w: w != "")


def plain_words(marked: Column) -> Column:
    """The words of a marked text as they are, in lower case."""
    return words(F.replace(F.replace(marked, F.lit(NAME), F.lit("")), F.lit(UNIT), F.lit("")))


def template(marked: Column) -> Column:
    """A marked text with placeholders in place of names, units and numbers; it has as many words."""
    out = F.regexp_replace(marked, rf"([{NAME}{UNIT}]){_WORD}+", "$1")
    return F.regexp_replace(out, rf"(?<!{_WORD})\d{_WORD}*", NUMBER)


def window_hashes(template_words: Column, size: int | Column = WINDOW_WORDS) -> Column:
    """The hash of every window of ``size`` words, in order; one window for fewer words, none for none."""
    last = F.greatest(F.size(template_words) - size, F.lit(0))
    every = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(template_words, i, size)))
    return F.when(F.size(template_words) > 0, every)


def _split(rows: DataFrame, key: str) -> DataFrame:
    """``(key, t, w)``: the words of each text with and without placeholders."""
    marked = rows.select(key, marked_text("text").alias("marked"))
    return marked.select(key, words(template(F.col("marked"))).alias("t"), plain_words(F.col("marked")).alias("w"))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``(item_id, plain, window)``: the distinct windows of each item, with placeholders and of plain words."""
    split = _split(benchmark, "item_id")
    # A text of nothing but placeholders, such as a single name, would be found in any other.
    telling = split.where(F.exists("t", lambda w: ~w.isin(NAME, UNIT, NUMBER)))
    formed = telling.select("item_id", F.lit(False).alias("plain"), F.explode(window_hashes(F.col("t"))).alias("window"))
    size = F.when(F.size("w") < SHORT_WORDS, F.size("w")).otherwise(WINDOW_WORDS)
    return formed.unionByName(split.select("item_id", F.lit(True).alias("plain"), F.explode(window_hashes(F.col("w"), size)).alias("window"))).distinct()


def _agreeing(pairs: DataFrame, documents: DataFrame, items: DataFrame) -> DataFrame:
    """The ``(key, item_id)`` of ``pairs`` whose placeholders are filled by one rule.

    A document is laid over an item where most of their filled windows meet.
    """
    def filled(rows: DataFrame, key: str, at: str, w: str) -> DataFrame:
        both = rows.select(key, words(marked_text("text")).alias(w), words(template(marked_text("text"))).alias("t"))
        return both.select(key, w, F.posexplode(window_hashes(F.col("t"))).alias(at, "window"))

    left = filled(documents.join(pairs.select("key").distinct(), "key", "left_semi"), "key", "doc_at", "doc_words")
    right = filled(items, "item_id", "item_at", "item_words").join(pairs, "item_id")
    met = left.join(right, ["key", "window"]).withColumn("shift", F.col("doc_at") - F.col("item_at"))
    own = F.slice("item_words", F.col("item_at") + 1, WINDOW_WORDS)
    theirs = F.slice("doc_words", F.col("doc_at") + 1, WINDOW_WORDS)
    slots = F.filter(F.arrays_zip(own.alias("a"), theirs.alias("b")), lambda s: s["a"].rlike(rf"^[{NAME}{UNIT}\d]"))
    values = met.select("key", "item_id", "shift", F.explode(slots).alias("s")).groupBy("key", "item_id", "shift", "s.a").agg(
        F.count(F.lit(1)).alias("n"), (F.min("s.b") != F.max("s.b")).cast("int").alias("at_odds")
    )
    laid = values.groupBy("key", "item_id", "shift").agg(F.sum("n").alias("n"), F.max("at_odds").alias("at_odds"))
    best = laid.groupBy("key", "item_id").agg(F.min_by("at_odds", F.struct(-F.col("n"), "at_odds")).alias("at_odds"))
    return pairs.join(best.where("at_odds = 1"), ["key", "item_id"], "left_anti")


def held_items(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``(key, item_id, windows, item_windows)`` for every item that a document holds.

    ``documents`` has the columns key and text, ``benchmark`` item_id and text.
    """
    items = materialize(_item_windows(benchmark), "benchmark-windows")
    total = items.groupBy("item_id", "plain").agg(F.count(F.lit(1)).alias("item_windows"))
    wanted = F.broadcast(items) if items.count() <= BROADCAST_WINDOWS else items
    short = _split(benchmark, "item_id").select(F.size("w").alias("n")).where(F.col("n").between(1, SHORT_WORDS - 1)).distinct().collect()
    found_in = {n: F.size("w") == n if n < TELLING_WORDS else F.lit(True) for n in sorted({WINDOW_WORDS, *(r.n for r in short)})}
    plain = [F.when(fits, window_hashes(F.col("w"), n)).otherwise(F.array().cast("array<bigint>")) for n, fits in found_in.items()]
    every = F.concat(window_hashes(F.col("t")), *plain)
    met = _split(documents, "key").select("key", F.explode(every).alias("window")).join(wanted, "window").groupBy("key", "item_id", "plain", "window").agg(F.lit(1).alias("one"))
    shares = met.groupBy("key", "item_id", "plain").agg(F.count(F.lit(1)).alias("windows")).join(total, ["item_id", "plain"])
    enough = shares.where(F.col("windows") >= min_share * F.col("item_windows"))
    best = enough.groupBy("key", "item_id").agg(F.max(F.struct("plain", "windows", "item_windows")).alias("best"))
    found = materialize(best.select("key", "item_id", "best.*"), "benchmark-matches")
    pairs = found.where(~F.col("plain")).select("key", "item_id")
    with_slots = benchmark.where(template(marked_text("text")).rlike(f"[{NAME}{UNIT}{NUMBER}]")).join(pairs.select("item_id").distinct(), "item_id", "left_semi")
    if not with_slots.isEmpty():
        agreeing = _agreeing(pairs, documents, with_slots).unionByName(found.where("plain").select("key", "item_id"))
        found = found.join(agreeing, ["key", "item_id"], "left_semi")
    return found.select("key", "item_id", "windows", "item_windows")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; equal texts share their fate."""
    key = F.xxhash64("text")
    held = held_items(documents.select(key.alias("key"), "text"), benchmark).select(F.col("key").alias("held_key")).distinct()
    return documents.join(held, key == held["held_key"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items: doc_id, item_id, windows, item_windows."""
    return name_contaminated(corpus_table(spark, data_dir, "documents", ["doc_id", "text"]), corpus_table(spark, data_dir, "benchmark"))


def name_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, windows, item_windows)`` for every row of ``documents`` that holds an item, also without an id."""
    key = F.xxhash64("doc_id", "text").alias("key")
    held = materialize(held_items(documents.select(key, "text"), benchmark), "benchmark-held")
    return documents.select("doc_id", key).join(held, "key").select("doc_id", "item_id", "windows", "item_windows")

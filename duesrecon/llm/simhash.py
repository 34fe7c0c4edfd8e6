"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Every document gets a fingerprint: each bit is the majority of that bit over the XXH64 hashes of
its word shingles.  Equal fingerprints are merged first, so exact copies cost nothing further.  Two
fingerprints within ``radius`` bits agree on at least two of ``radius + 2`` bit blocks, so they meet
in a shard keyed by one pair of blocks.  In each shard the fingerprints form a BK-tree, whose
children are keyed by their Hamming distance to the parent; a search follows only the edges within
the radius, and takes what it finds out of the tree, so a dense group of near copies costs one pass
instead of all its pairs.  A shard above ``TREE_ROWS`` fingerprints is split into parts, and each
pair of parts gets a tree of its own: no task holds more, and no pair is missed.

Null and empty texts have fingerprint zero and link like any other.  Rows without an id take the
component of the documents with their fingerprint, and link nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.llm.storage import corpus_table, materialize
from duesrecon.operators.identity import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TREE_ROWS = 20_000
GROUP_TASKS = 64
_COUNT_ROWS = 1 << 16


def text_fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 for a text without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    n = max(1, len(found) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([np.zeros(1, np.int64), ends[: n - 1]])
    stops = ends[min(words, len(found)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)), np.uint64, n)
    set_in = np.zeros(64, np.int64)
    for at in range(0, n, _COUNT_ROWS):
        set_in += np.unpackbits(hashes[at : at + _COUNT_ROWS].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > n).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.fromiter((text_fingerprint(x.as_py(), words) for x in b.column(1).cast(pa.binary())), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def near_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Positions of linked values: as few links as join all values that the radius joins."""
    if len(values) == 2:
        return [(0, 1)] if (values[0] ^ values[1]).bit_count() <= radius else []
    parent, live, children = [-1], [1], [{}]
    for i in range(1, len(values)):
        at = 0
        while True:
            live[at] += 1
            d = (values[i] ^ values[at]).bit_count()
            if d not in children[at]:
                break
            at = children[at][d]
        children[at][d] = i
        parent.append(at)
        live.append(1)
        children.append({})
    alive = [True] * len(values)

    def take(i: int) -> None:
        alive[i] = False
        while i >= 0:
            live[i] -= 1
            i = parent[i]

    links = []
    for seed in range(len(values)):
        if not alive[seed]:
            continue
        take(seed)
        queue = [seed]
        while queue and live[0]:
            i = queue.pop()
            stack = [0]
            while stack:
                at = stack.pop()
                if not live[at]:
                    continue
                d = (values[i] ^ values[at]).bit_count()
                if d <= radius and alive[at]:
                    take(at)
                    links.append((i, at))
                    queue.append(at)
                stack += [c for edge, c in children[at].items() if d - radius <= edge <= d + radius]
    return links


def _block_masks(radius: int) -> list[int]:
    """For each pair of bit blocks, the signed mask of its bits."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _shards(marked: DataFrame, radius: int, tree_rows: int) -> DataFrame:
    """``(shard, part, fingerprint, id)``: every fingerprint in the shard of each pair of blocks."""
    masks = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_block_masks(radius))])
    rows = marked.select("fingerprint", "id", F.explode(masks).alias("k")).select(F.xxhash64("k.pair", "k.bits").alias("shard"), "fingerprint", "id")
    large = materialize(
        rows.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) * 2 / tree_rows).cast("int").alias("parts")).where(F.col("parts") > 2), "simhash-large-shards"
    )
    if large.isEmpty():
        return rows.select("shard", F.lit(0).alias("part"), "fingerprint", "id")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    spread = rows.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return spread.withColumn("other", other).select(
        "shard", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).cast("int").alias("part"), "fingerprint", "id"
    )


def fingerprint_links(marked: DataFrame, radius: int = RADIUS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links ``(src, dst)`` between the ids of ``marked`` (fingerprint, id: one row for each fingerprint).

    The links join whatever chains of fingerprints within ``radius`` bits join.
    """
    dealt = _shards(marked, radius, tree_rows).repartition("shard", "part").sortWithinPartitions("shard", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in _with_end(batches):
            if b is not None:
                table = np.stack([b.column(i).to_numpy().astype(np.int64) for i in range(4)])
                table = table if rest is None else np.concatenate([rest, table], axis=1)
            elif rest is None:
                return
            else:
                table = rest
            edges = np.flatnonzero((np.diff(table[:2]) != 0).any(axis=0)) + 1
            cuts = np.concatenate([[0], edges, [table.shape[1]] if b is None else []]).astype(np.int64)
            rest = table[:, cuts[-1] :]
            src, dst = [], []
            for a, z in zip(*(c[np.diff(cuts) > 1].tolist() for c in (cuts[:-1], cuts[1:])), strict=True):
                ids = table[3, a:z]
                for i, j in near_links(table[2, a:z].view(np.uint64).tolist(), radius):
                    src.append(ids[i])
                    dst.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return dealt.mapInArrow(run, "src bigint, dst bigint").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row; the component is named by its smallest id."""
    marked = materialize(fingerprints(documents, words), "simhash-fingerprints")
    heads = materialize(marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "simhash-heads")
    components = connected_components(fingerprint_links(heads.select("fingerprint", "id"), radius, tree_rows))
    # A fingerprint of one document without links needs no entry: its document stands alone.
    shared = materialize(
        heads.join(components, F.col("id") == F.col("node"), "left")
        .where((F.col("n") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "id").alias("component_id")),
        "simhash-components",
    )
    return marked.join(shared, "fingerprint", "left").select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def hex_digits(fingerprint: str) -> Column:
    """A fingerprint column as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def keep_first(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, all columns kept.

    Rows are told apart by id and text, so different texts that share an id are judged each for itself, and
    rows without an id like any others, which they never outlast.  Of equal rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    rows = near_duplicates(documents.select(key.alias("doc_id"), "text"), words, radius).select(F.col("doc_id").alias("key"), "component_id")
    rows = rows.groupBy("key").agg(F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    found = materialize(rows.join(documents.select("doc_id", key.alias("key")).distinct(), "key"), "simhash-groups")
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"), F.count(F.lit(1)).alias("members"))
    # A group may hold a large part of all rows: its rows are dealt over several tasks, each with the row that stays.
    deal = F.explode(F.sequence(F.lit(0), F.lit(GROUP_TASKS - 1)))
    first = first.where("members > 1").select("component_id", F.col("first.key").alias("first_key"), deal.alias("dealt"))
    members = found.select("key", "component_id", F.pmod("key", F.lit(GROUP_TASKS)).cast("int").alias("dealt"))
    copies = materialize(members.join(first, ["component_id", "dealt"]).where("key != first_key").select(F.col("key").alias("copy_key")), "simhash-copies")
    kept = documents.join(copies, key == copies["copy_key"], "left_anti")
    repeated = materialize(found.where("n > 1").select(F.col("key").alias("repeated_key")), "simhash-repeated-rows")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key == repeated["repeated_key"], "left_anti")
    packed = kept.join(repeated, key == repeated["repeated_key"], "left_semi").select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return once.unionByName(packed.dropDuplicates(["key"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint, component_id."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id")

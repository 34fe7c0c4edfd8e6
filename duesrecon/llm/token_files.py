"""Token ids as compact binary files: byte planes compressed with Zstandard, behind a chunk index.

Documents are put in the order of their ids, encoded, and written as numbered files.  A file holds
the ids of whole documents, each followed by the end id, in blocks of ``BLOCK_IDS``.  A block is
transposed into four byte planes: the lowest bytes of all its ids, then the next bytes, and so on.
Each plane is compressed by itself; those of high bytes, which no id uses, shrink to a few bytes.

Layout of a file, all numbers little-endian::

    8 bytes     "IDPLANES"
    frames      for each block its four planes, each one Zstandard frame
    index       Zstandard frame of int64 numbers: ids in the file, documents, blocks;
                document ids; their id counts; whether each document id is present (1) or null (0);
                lengths of the frames, four for each block
    8 bytes     length of the index frame

The index leads to any block, and so to any document, without reading the blocks before it.

Null and empty texts give the end id alone.  Rows without a document id come first.  A document is
never split between files, so a file can exceed ``FILE_IDS`` by its last document.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.files import read_files, write_file
from duesrecon.llm.storage import corpus_table, materialize, new_folder

MAGIC = b"IDPLANES"
SUFFIX = ".ids"
PLANES = 4
END_ID = 1
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 22
CACHE_WORDS = 300_000
VOCABULARY = "word_bpe_49k.json"
# Python also splits at these separators, which are symbols to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECES = re.compile(r"(?:\S|[\x1c-\x1f])+")


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write each byte as a letter: visible Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """The ids of white-space separated pieces of text, as little-endian 32-bit numbers.

    For tokenizers that never join ids over white space and ignore case.  Words come back often, so
    their ids are kept; when ``CACHE_WORDS`` are kept, the encoder starts anew.
    """

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        # Some letters turn into a letter and a mark, which joins the symbols after it.
        plain = unicodedata.is_normalized("NFC", word) and "Σ" not in word and "İ" not in word
        if plain and word[-1] in ",." and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif plain and word.isalpha():
            # What the tokenizer does to a word of letters alone, without its overhead for each call.
            letters = word.lower().encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > CACHE_WORDS:
            self.clear()
        # Lower case lets more words share an entry.  Final sigma and special tokens depend on case.
        if "Σ" not in text and "İ" not in text and "<|" not in text:
            text = text.lower()
        pieces = _PIECES.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))


def pack_file(doc_ids: list[int | None], documents: list[bytes], level: int = 1) -> list[bytes]:
    """The parts of a file that holds the given id strings (32-bit little-endian)."""
    pack = zstandard.ZstdCompressor(level=level).compress
    ids = np.frombuffer(b"".join(documents), "<u4")
    frames = []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = np.ascontiguousarray(ids[at : at + BLOCK_IDS].view(np.uint8).reshape(-1, PLANES).T)
        frames += [pack(plane) for plane in planes]
    counts = [len(d) // 4 for d in documents]
    index = np.array(
        [len(ids), len(documents), len(frames) // PLANES, *(d or 0 for d in doc_ids), *counts, *(d is not None for d in doc_ids), *map(len, frames)], "<i8"
    )
    packed = pack(index.tobytes())
    return [MAGIC, *frames, packed, len(packed).to_bytes(8, "little")]


def unpack_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """``(document ids, their id counts, all ids)`` of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of token ids")
    unpack = zstandard.ZstdDecompressor().decompress
    size = int.from_bytes(content[-8:], "little")
    index = np.frombuffer(unpack(content[-8 - size : -8]), "<i8")
    n, docs, blocks = index[:3].tolist()
    doc_ids, counts, present, lengths = np.split(index[3:], [docs, 2 * docs, 3 * docs])
    if len(lengths) != PLANES * blocks or counts.sum() != n:
        raise ValueError("the index does not match the file")
    ids, at = np.empty(n, "<u4"), len(MAGIC)
    view = memoryview(content)
    for b in range(blocks):
        size = min(BLOCK_IDS, n - b * BLOCK_IDS)
        planes = []
        for length in lengths[PLANES * b : PLANES * (b + 1)].tolist():
            planes.append(np.frombuffer(unpack(view[at : at + length]), np.uint8))
            at += length
        ids[b * BLOCK_IDS : b * BLOCK_IDS + size] = np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4")[:, 0]
    return [d if p else None for d, p in zip(doc_ids.tolist(), present.tolist(), strict=True)], counts, ids


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    Rows that share an id, or have none, stand in an order that follows from their texts.
    Returns one row for each file: ``part`` and ``number``, whose order is that of the documents,
    ``name``, ``documents`` and ``ids``.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, encoded, size, number = [], [], 0, 0

        def write() -> pa.RecordBatch:
            name = f"{part:06d}-{number:06d}{SUFFIX}"
            write_file(f"{folder}/{name}", pack_file(doc_ids, encoded))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name, "documents": len(doc_ids), "ids": size // 4}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                encoded.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(encoded[-1])
                if size >= 4 * file_ids:
                    yield write()
                    doc_ids, encoded, size, number = [], [], 0, number + 1
        if doc_ids:
            yield write()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    return materialize(ordered.mapInArrow(run, "part int, number int, name string, documents bigint, ids bigint"), "token-file-list")


def read_token_files(spark: SparkSession, folder: str, written: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files listed in ``written``.

    ``start`` counts the ids of all documents before it.  The running sum over the files has one
    row for several million ids.
    """
    place = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("name", F.coalesce(F.sum("ids").over(place), F.lit(0)).alias("file_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                doc_ids, counts, ids = unpack_file(content.as_py())
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(doc_ids)), pa.array(doc_ids, pa.int64()), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["name", "doc_id", "in_file", "n_tokens", "ids_crc32"],
                )

    files = read_files(spark, folder, SUFFIX).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    rows = files.mapInArrow(run, "name string, doc_id bigint, in_file bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(starts, "name").select("doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")


def encode_table(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token files to a new shared folder and describe them as read back."""
    spark = documents.sparkSession
    folder = new_folder(spark, "token-files")
    written = write_token_files(documents, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    if written.isEmpty():
        return spark.createDataFrame([], "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return read_token_files(spark, folder, written)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files: doc_id, start, n_tokens, ids_crc32."""
    return encode_table(corpus_table(spark, data_dir, "documents", ["doc_id", "text"]))

"""Web archives in WARC format, compressed with Zstandard: one frame for each record.

An archive starts with a skippable frame that holds the compression dictionary, itself compressed or
not.  Every record is one Zstandard frame made with that dictionary, so records can be read one by
one.  The reader checks each record: the version line, the named fields, that the block is as long as
``Content-Length`` says and is followed by two line ends, and that the payload has the stated digest.
A record that fails comes as a row whose ``error`` says why, and reading goes on at the next frame.

The writer stores the payload of equal pages once: of pages with equal payloads of at least
``REVISIT_BYTES`` bytes, the one with the smallest id is a ``response`` and the others are ``revisit``
records that refer to it.  Pages that share the smallest id are all responses.  A null payload is
empty; a null address leaves out the field; pages without an id are always responses.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.llm.files import read_files, write_file
from duesrecon.llm.storage import corpus_table, materialize, new_folder

SUFFIX = ".warc.zst"
REVISIT_BYTES = 100
FILE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 300
SAMPLE_PAGE_BYTES = 64 << 10
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "file string, offset bigint, type string, record_id string, refers_to string, uri string, date string, "
    "payload_digest string, payload_bytes bigint, payload binary, error string"
)


def train_dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """A compression dictionary from at most ``SAMPLE_PAGES`` pages; empty if they are too few to learn from."""
    usable = pages.where(F.octet_length("html").between(1, SAMPLE_PAGE_BYTES))
    chosen = usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = usable.join(F.broadcast(chosen), "page_id", "left_semi").select("html").limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(size, [row.html.encode() for row in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of a page: a response, or a revisit without payload if ``refers_to`` is given."""
    name = "<urn:page:{}>".format
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', uri)}"] if uri else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {name(refers_to)}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Returns the name and number of records of each archive.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    raw = train_dictionary(pages)
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    long_enough = hashed.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = hashed.join(materialize(firsts, "repeated-payloads"), "digest", "left")
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(raw) if raw else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        start = [DICTIONARY_MAGIC.to_bytes(4, "little"), len(raw).to_bytes(4, "little"), raw] if raw else []
        part, number, frames, size = TaskContext.get().partitionId(), 0, [], 0

        def write() -> pa.RecordBatch:
            name = f"pages-{part:06d}-{number:06d}{SUFFIX}"
            write_file(f"{folder}/{name}", start + frames)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(frames)], pa.int64())], ["name", "records"])

        for b in batches:
            for i in range(b.num_rows):
                page_id, url, html, digest, first = (c[i].as_py() for c in b.columns)
                frames.append(compressor.compress(record(page_id, url, html.encode(), digest, first, date)))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield write()
                    number, frames, size = number + 1, [], 0
        if frames:
            yield write()

    written = marked.select("page_id", "url", "html", "digest", refers_to).mapInArrow(run, "name string, records bigint")
    return materialize(written, "archive-list")


def frames(content: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """``(offset, content, error)`` of every frame of an archive."""
    at, known = 0, None
    while at < len(content):
        magic = int.from_bytes(content[at : at + 4], "little")
        if magic & ~0xF == 0x184D2A50:
            size = int.from_bytes(content[at + 4 : at + 8], "little")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(content[8 : 8 + size])
                known = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(raw) if raw[:4] == FRAME_MAGIC else raw)
            at += 8 + size
            continue
        start, out = at, []
        one = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
        try:
            while not one.eof:
                piece = content[at : at + (1 << 16)]
                if not len(piece):
                    raise zstandard.ZstdError("the frame is cut off")
                out.append(one.decompress(piece))
                at += len(piece)
            at -= len(one.unused_data)
            yield start, b"".join(out), None
        except zstandard.ZstdError as e:
            yield start, None, f"frame: {e}"
            found = bytes(content[start + 4 :]).find(FRAME_MAGIC)
            at = len(content) if found < 0 else start + 4 + found


def parse_record(content: bytes) -> dict:
    """The fields of a record, its payload, and what is wrong with it, if anything."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        return {"error": "no WARC header"}
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {
        "type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]
    if missing:
        return out | {"error": f"missing {', '.join(missing)}"}
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": "the block is not as long as Content-Length says"}
    block, stated = rest[:-4], fields.get("warc-payload-digest", "").removeprefix("sha256:")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if length and out["type"] == "revisit" else len(payload)
    digest = stated if out["type"] == "revisit" else hashlib.sha256(payload).hexdigest()
    wrong = out["type"] != "revisit" and fields.get("warc-payload-digest", "").startswith("sha256:") and digest != stated
    return out | {"payload_digest": digest, "payload_bytes": size, "payload": payload, "error": "the payload has another digest" if wrong else None}


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, see ``RECORDS``; without ``payload`` that column is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                rows, size = [], 0
                for offset, frame, error in frames(memoryview(content.as_buffer())):
                    row = {"file": path, "offset": offset} | ({"error": error} if frame is None else parse_record(frame))
                    size += len(row.get("payload") or b"") if payload else 100
                    rows.append(row if payload else row | {"payload": None})
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))])
    return read_files(spark, folder, SUFFIX).mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe the records read back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    folder = new_folder(spark, "archives")
    written = write_archives(corpus_table(spark, data_dir, "pages"), folder)
    if written.isEmpty():
        return spark.createDataFrame([], "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
    records = read_archives(spark, folder, payload=False)
    faulty = F.raise_error(F.concat(F.lit("unreadable record in "), "file", F.lit(": "), "error"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(\d+|-\d+)>$", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("error").isNull(), F.col("payload_digest")).otherwise(faulty.cast("string")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )

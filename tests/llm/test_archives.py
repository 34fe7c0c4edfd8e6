"""Archived pages against digests and references computed page by page."""

from __future__ import annotations

import hashlib

from duesrecon.llm import warc


def test_archived_pages_equal_a_plain_computation(spark, tmp_path):
    # Made-up pages: repeated long and short ones, one byte on either side of the limit, empty and missing ones.
    long, edge, short = "<p>" + "river " * 60, "x" * 100, "y" * 99
    texts = [long, edge, short, None, "", long, "é" * 50, short, edge, "é" * 50, long + "!", "a\r\n\r\nb\x00" * 30, None, long]
    pages = [(7 * i % 31, f"https://example.org/{i}", text) for i, text in enumerate(texts)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")

    firsts: dict[str, int] = {}
    for page_id, _, text in sorted(pages):
        firsts.setdefault(text or "", page_id)
    expected = []
    for page_id, _, text in pages:
        payload = (text or "").encode()
        first = firsts[text or ""] if len(payload) >= 100 else page_id
        revisit = first != page_id
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))

    found = warc.archive_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, found.collect())) == sorted(expected)

"""The corpus operators on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from duesrecon.llm import decontamination, ftrl, language_model, licences, mixing, quality, search, simhash, token_files, toxicity, warc
from duesrecon.llm.hashing import text_tokens

WORDS = "river stone green walk paper light under seven cloud music table north glass bread voice silent".split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[a]}{WORDS[b]}" if c else WORDS[a] for a, b, c in rng.integers(0, [16, 16, 2], (words, 3)))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, prose(i, 5 + 7 * (i % 9)), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, rows[3][1], "en", "s0", None) for i in range(12)]  # exact copies
    rows += [(120, prose(1, 4000), None, None, 0), (121, None, "en", "s1", 0), (122, "", "en", "s1", 0), (None, "no id here", "en", "s2", 1)]
    rows += [rows[5], (123, " \t\n ", "en", "s2", 1), (124, "Ünï çode ΣΑΣ <|endoftext|> it's 12.5 km", "xx", "s2", 1)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).persist()


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_token_hashes_do_not_depend_on_position_or_neighbours():
    texts = pa.array(["Word other!!", None, "", "other word", "x" * 3_000_000 + " word"])
    found = [(int(r), int(h)) for _, _, hashes, rows in text_tokens(texts) for h, r in zip(hashes[0], rows, strict=True)]
    by_row = {r: [h for q, h in found if q == r] for r in range(5)}
    assert [len(by_row[r]) for r in range(5)] == [3, 0, 0, 2, 2]
    assert by_row[0][0] == by_row[3][1] == by_row[4][1] and by_row[0][1] == by_row[3][0]


@pytest.mark.parametrize("module,fit,name", [(quality, quality.fit_quality, "quality"), (toxicity, toxicity.fit_toxicity, "toxic")])
def test_classifiers_separate_held_out_rows(spark, module, fit, name):
    rows = [(i, prose(i, 30) + (" dreadful nonsense" if i % 3 == 0 else "")) for i in range(400)] + [(1000, None), (None, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)], f"doc_id bigint, {name} int")
    scored = ftrl.add_score(table, fit(table, labels)).withColumn("held_out", module.held_out()).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored if r.held_out and r.doc_id < 400]
    assert len(held) > 50 and np.mean(held) > 0.95


def test_classifier_without_labels_keeps_everything(spark, documents, empty):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality.fit_quality(documents, labels)
    assert quality.keep_good(documents, model).count() == documents.count()
    assert ftrl.add_score(empty, model).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(pairs: list[tuple[int, int]], radius: int) -> dict[int, int]:
    label = {i: i for i, _ in pairs}
    changed = True
    while changed:
        changed = False
        for a, x in pairs:
            for b, y in pairs:
                if (x ^ y).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_brute_force(documents):
    rows = documents.collect()
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect() if r.doc_id is not None}
    prints = [(r.doc_id, brute_fingerprint(r.text)) for r in rows if r.doc_id is not None]
    assert all(found[i].fingerprint & (2**64 - 1) == x for i, x in prints)
    expected = components(prints, 4)
    assert {i: r.component_id for i, r in found.items()} == expected
    kept = simhash.keep_first(documents)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(expected.values()))
    assert kept.columns == documents.columns


def test_split_shards_find_the_links_of_whole_ones(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, 5)) for c in centres for _ in range(40)})
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, id bigint")
    expected = components(list(enumerate(values)), 4)
    for rows in (20_000, 16):
        links = [(r.src, r.dst) for r in simhash.fingerprint_links(table, tree_rows=rows).collect()]
        assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in links)
        label = {i: i for i in range(len(values))}
        for _ in values:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == expected


def test_mix_meets_targets_to_the_word(documents, empty):
    rows = documents.select("doc_id", "source", mixing.word_count().alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    taken = mixing._planned_mix(rows).collect()
    assert len(taken) == documents.count() and all(0 <= r.taken <= 3 * r.size for r in taken)
    sizes, weight = Counter(), {s: i % 3 + 1 for i, s in enumerate(["s0", "s1", "s2", None])}
    for r in taken:
        sizes[r.source] += r.size
    target, free, rest = {}, set(sizes), sum(sizes.values())
    while over := [s for s in free if rest * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]]:
        target |= {s: 3 * sizes[s] for s in over}
        free, rest = free - set(over), rest - sum(3 * sizes[s] for s in over)
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    for s, t in target.items():
        assert abs(sum(r.taken for r in taken if r.source == s) - t) <= 1
        assert all(math.isclose(r.target, t) for r in taken if r.source == s)
    assert mixing.mixed_documents(empty).count() == 0


def test_token_files_round_trip(documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    found = sorted(token_files.encode_table(documents).collect(), key=lambda r: r.start)
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for r, row in zip(found, rows, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_table(empty).count() == 0


def test_words_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    letters = ["İ", "क़", "e\u0301", "Å", "ß", "ǅ", "Σ", "\x1c", "\x1f", "\x85", "\u200b", "'s", "<|endoftext|>", "7"]
    for text in [f"{a}{x}{b}" for x in letters for a in ("", "Word", "two ") for b in (",", ".", "'s", " end", "")]:
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_benchmark_items_are_found_with_other_values(spark, documents):
    item = "Here Tim has 5 km to go before Joe sees 5 km more of the road."
    rows = [
        (1, "At noon Ann has 12 km to go before Eve sees 12 km more of the road. Fine."),
        (2, "At noon Ann has 12 km to go before Eve sees 13 km more of the road. Fine."),
        (3, "nothing of the kind"),
        (4, None),
        (5, "short item"),
    ]
    table = spark.createDataFrame(rows, "key bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Short item!"), (3, None), (3, "")], "item_id bigint, text string")
    assert sorted((r.key, r.item_id) for r in decontamination.held_items(table, benchmark).collect()) == [(1, 1), (5, 2)]
    assert decontamination.drop_contaminated(documents, benchmark).count() == documents.count()


def found_items(spark, texts: list[str], items: list[str]) -> list[tuple[int, int]]:
    """``(text, item)`` of every item held, by their places in the lists."""
    table, benchmark = (spark.createDataFrame(list(enumerate(rows)), f"{key} bigint, text string") for key, rows in (("key", texts), ("item_id", items)))
    return sorted((r.key, r.item_id) for r in decontamination.held_items(table, benchmark).collect())


def test_near_copies_of_items_are_found_with_values_at_odds(spark):
    item = "the path from the mill to the lake is 5 km long and whoever walks on to the old stone bridge behind the hill needs another 5 km"
    assert found_items(spark, [f"so {item[:-4]}6 km", item.replace("5", "7", 1).replace("hill", "barn").replace("lake", "sea")], [item]) == [(0, 0)]


def test_short_items_are_found_inside_documents(spark):
    texts = ["Here is one more for the quiz tonight: Who wrote Hamlet? Nobody knew.", "Question: What is the capital of France? Answer: Paris.", "Who wrote the long letter to Hamlet is not known to anyone here."]
    assert found_items(spark, texts, ["Who wrote Hamlet?", "What is the capital of France?"]) == [(0, 0), (1, 1)]


def test_names_at_the_start_of_sentences_can_differ(spark):
    item = "Tom has 5 apples. Tom gives 2 to Ann. How many apples does Tom have left?"
    other = "Sam has 7 apples. Sam gives 3 to Eve. How many apples does Sam have left?"
    assert found_items(spark, [other, other.replace("does Sam", "does Eve"), item.lower(), "Yes"], [item, "Hamlet"]) == [(0, 0), (2, 0)]


def test_archives_round_trip_and_refer_to_the_first_copy(spark, tmp_path):
    page = "<html>" + "x y " * 60 + "</html>"
    rows = [(5, "http://a/ b\n", page), (3, None, page), (9, "http://c", page), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", page)]
    rows += [(100 + i, f"http://p/{i}", f"<p>{prose(i, 50)}</p>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/a", date="2025-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert len(found) == len(rows) and all(r.error is None for r in found.values())
    for i, _, html in rows:
        r = found[f"<urn:page:{'' if i is None else i}>"]
        assert r.type == ("revisit" if i in (5, 9) else "response") and r.payload_bytes == len(html or "")
        assert r.refers_to == ("<urn:page:3>" if i in (5, 9) else None) and bytes(r.payload).decode() == ("" if i in (5, 9) else html or "")


def test_damaged_records_are_reported_and_the_rest_is_read():
    import zstandard

    records = [warc.record(i, "http://a", b"text %d" % i, "0" * 64, None, "2025-01-01T00:00:00Z") for i in range(3)]
    pack = zstandard.ZstdCompressor().compress
    broken = bytearray(pack(records[1]))
    broken[6:12] = b"\xff" * 6
    read = [(error, frame and warc.parse_record(frame)) for _, frame, error in warc.frames(memoryview(pack(records[0]) + bytes(broken) + pack(records[2][:-3])))]
    assert read[0][1]["error"] == "the payload has another digest"
    assert any(error for error, _ in read[1:-1])
    assert "Content-Length" in read[-1][1]["error"]


def test_language_model_prefers_the_target(spark, documents, empty):
    rows = [(i, prose(i, 40), False) for i in range(40)] + [(100 + i, "plain green river walk " * 10, True) for i in range(10)] + [(200, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, target boolean")
    scores = {r.doc_id: r.score for r in language_model.add_difference(table, language_model.fit(table)).collect()}
    assert len(scores) == len(rows) and min(scores[100 + i] for i in range(10)) > max(scores[i] for i in range(40))
    none = language_model.fit(empty.withColumn("target", F.lit(True)))
    assert {r.score for r in language_model.add_difference(documents, none).collect()} == {0.0}


def test_language_model_counts_every_word(spark, monkeypatch):
    # Far more words than any fixed vocabulary would hold, each about as rare as the topic words.
    filler = [(i, " ".join(f"w{i}x{j}" for j in range(100)), False) for i in range(60)]
    topics = [(100 + i, f"{a} {b} {a}", a == "quartz") for i, (a, b) in enumerate([("quartz", "vein"), ("ballet", "shoe")] * 2)]
    table = spark.createDataFrame([*filler, *topics, (200, None, True)], "doc_id bigint, text string, target boolean")
    pairs, words = (Counter(), Counter()), (Counter(), Counter())
    split = lambda text: ["", *(text or "").split(), ""]
    for _, text, target in table.collect():
        for model in range(1 + target):
            pairs[model].update(zip(split(text), split(text)[1:], strict=False))
            words[model].update(split(text)[1:])
    total, scale = words[1].total(), words[1].total() / words[0].total()

    def loss(model, a, b):
        times = 1 if model else scale
        frequent = (times * words[model][b] + 1) / (total + len(words[0]))
        return -math.log((times * pairs[model][a, b] + 50 * frequent) / (times * words[model][a] + 50))

    for size in (8 << 20, 4000):
        monkeypatch.setattr(language_model, "PORTION_BYTES", size)
        found = {r.doc_id: r.score for r in language_model.add_difference(table, language_model.fit(table)).collect()}
        for i, text, _ in table.collect():
            assert found[i] == pytest.approx(np.mean([loss(0, a, b) - loss(1, a, b) for a, b in zip(split(text), split(text)[1:], strict=False)]), abs=1e-5)
        assert found[100] > found[101]


@pytest.mark.parametrize("common_words", [0, 12, 1024])
def test_search_equals_brute_force(documents, common_words):
    queries = documents.where("doc_id % 10 = 0").select(F.col("doc_id").alias("query_id"), "text")
    index = search.build_index(documents, shard_rows=7)
    found = search.search(index, queries, k=5, query_rows=4, common_words=common_words).collect()
    words = lambda t: Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower()))
    rows = [(r.doc_id, words(r.text)) for r in documents.collect()]
    mean = sum(sum(c.values()) for _, c in rows) / len(rows)
    held = Counter(w for _, c in rows for w in c)
    idf = {w: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    for q in queries.collect():
        gain = lambda c, w: idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
        scores = sorted((sum(n * gain(c, w) for w, n in words(q.text).items() if w in c) for _, c in rows), reverse=True)
        got = [r.score for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q.query_id]
        assert got == pytest.approx([s for s in scores[:5] if s > 0], rel=1e-4)


def test_search_keeps_queries_with_one_id_apart(spark):
    rows = [(i, f"common {'apple' if i % 2 else 'pear'} n{i}") for i in range(40)]
    index = search.build_index(spark.createDataFrame(rows, "doc_id bigint, text string"))
    queries = spark.createDataFrame([(1, "apple"), (1, "pear"), (1, "pear"), (2, "common"), (None, "pear")], "query_id bigint, text string")
    found = search.search(index, queries, k=3).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in found) == sorted(
        [(1, k + 1, 2 * k + 1) for k in range(3)] + [(1, k + 1, 2 * k) for k in range(3)] * 2 + [(2, k + 1, k) for k in range(3)]
    )


def test_search_deals_long_queries_into_more_groups(documents, monkeypatch):
    queries = documents.where("doc_id % 10 = 0").select(F.col("doc_id").alias("query_id"), "text")
    index = search.build_index(documents)
    found = []
    for size in (search.QUERY_BYTES, 600):
        monkeypatch.setattr(search, "QUERY_BYTES", size)
        found.append(sorted(map(tuple, search.search(index, queries, k=4).collect())))
    assert found[0] == found[1] and found[0]


def test_search_finds_words_that_all_documents_hold():
    """In a large corpus such a word weighs less than a millionth."""
    queries = search.Queries(np.array([7]), np.array([5], np.uint64), np.array([1e-9]), np.array([0]), np.array([0]), np.array([1]), np.array([0, 1]))
    best = search.BestRows(queries, 2, 3.0)
    best.search([np.array([4, 9, 6]), np.array([3, 3, 3], np.float32), np.array([5], np.uint64), np.array([0, 2]), np.array([0, 2]), np.array([1, 2])])
    assert best.rows().column("doc_id").to_pylist() == [6, 4]


def test_token_files_order_rows_that_share_an_id_by_text(spark):
    rows = [(d, "word " * n) for d in (None, 3, 5) for n in range(1, 30)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    runs = [sorted(map(tuple, token_files.encode_table(table.repartition(n)).collect()), key=lambda r: r[1]) for n in (1, 6)]
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)


MIT = """Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without\r
modification, are permitted provided that the following conditions are met:\r
\r
1. Redistributions of source code must retain the above notice."""
APACHE = """Some tool of ours. It is fast. Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. More follows here."""


def test_licence_paragraphs_are_named_and_strange_ones_unknown(spark, documents):
    texts = [
        (1, "One two.\nReleased under the MIT License.\nThree."), (2, "Licensed under CC BY-NC 4.0."), (3, "Licensed under the Moonlight License, version 7."),
        (4, None), (5, ""), (6, MIT), (7, GPL), (8, BSD), (9, APACHE), (None, MIT), (6, GPL), (10, f"{GPL}\n\n{BSD}"), (11, "Released under the zlib License."),
    ]
    table = spark.createDataFrame(texts, "doc_id bigint, text string").unionByName(documents.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    found = licences.find_licences(table).collect()
    named = Counter((r.doc_id, r.family) for r in found if r.family != "unknown")
    assert named == Counter([(1, "mit"), (2, "cc-by-nc"), (6, "mit"), (7, "gpl"), (8, "bsd"), (9, "apache"), (None, "mit"), (6, "gpl"), (10, "gpl"), (10, "bsd")])
    assert all(r.doc_id is None or r.doc_id < 1000 for r in found)


def test_documents_are_scored_without_their_own_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PORTION_BYTES", 3000)
    rows = [(i, prose(i, 3 + i % 7), i % 3 == 0) for i in range(60)] + [(100, None, True), (101, prose(4, 7), False), (None, "no id", False)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, target boolean")
    found = {r.doc_id: r.score for r in language_model.compare(table.withColumns({"counted": F.lit(True), "scored": F.lit(True)})).collect()}
    split = lambda text: ["", *(text or "").split(), ""]
    vocabulary = len({w for _, text, _ in rows for w in split(text)[1:]})
    for i, text, _ in rows:
        others = [r for r in rows if r[0] != i]
        models = [[split(t) for _, t, target in others if target or not only] for only in (False, True)]
        pairs, words = ([Counter(x for t in m for x in of(t)) for m in models] for of in (lambda t: zip(t, t[1:], strict=False), lambda t: t[1:]))
        total = words[1].total()

        def loss(model, a, b):
            times = 1 if model else total / words[0].total()
            frequent = (times * words[model][b] + 1) / (total + vocabulary)
            return -math.log((times * pairs[model][a, b] + 50 * frequent) / (times * words[model][a] + 50))

        assert found[i] == pytest.approx(np.mean([loss(0, a, b) - loss(1, a, b) for a, b in zip(split(text), split(text)[1:], strict=False)]), abs=1e-5)


def test_random_targets_score_like_all_others(spark):
    rows = [(i, prose(i, 60), bool(np.random.default_rng(10_000 + i).integers(0, 2))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, target boolean")
    scores = {r.doc_id: r.score for r in language_model.compare(table.withColumns({"counted": F.lit(True), "scored": F.lit(True)})).collect()}
    groups = [[scores[i] for i, _, target in rows if target is which] for which in (False, True)]
    assert abs(np.mean(groups[0]) - np.mean(groups[1])) < 0.3 * np.std(list(scores.values()))


def test_texts_that_share_an_id_are_judged_each_for_itself(spark):
    texts = [prose(i, 50) for i in range(5)]
    rows = [(1, texts[0], 1), (1, texts[1], 2), (2, texts[0], 3), (3, texts[2], 4), (3, texts[3], 5), (None, texts[4], 6), (4, texts[4], 7), (None, "alone", 8), (3, texts[3], 9)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    kept = sorted((r.text for r in simhash.keep_first(table).collect()))
    assert kept == sorted([*texts, "alone"])
    assert [r.doc_id for r in simhash.keep_first(table).where(F.col("text").isin(texts[0], texts[4])).orderBy("text", "doc_id").collect()] == [i for _, i in sorted([(texts[0], 1), (texts[4], 4)])]


def test_items_are_found_in_rows_without_an_id(spark):
    item = "Tom has 5 apples. Tom gives 2 to Ann. How many apples does Tom have left?"
    rows = [(None, f"so: {item}"), (None, item[:40]), (None, item[30:]), (1, item.replace("5", "7").replace("Tom", "Sam")), (2, "Yes, I say yes to this."), (3, "Yes")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "Yes")], "item_id bigint, text string")
    found = decontamination.name_contaminated(table, benchmark).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == Counter([(None, 1), (1, 1), (3, 2)])
    assert decontamination.drop_contaminated(table, benchmark).count() == 3

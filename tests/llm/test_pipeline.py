"""All stages of the corpus pipeline on a small corpus made up for this test."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_keep_what_they_should(spark, tmp_path):
    item = "the quick old baker sold exactly ninety small loaves to seven hungry sailors before noon today"
    good = {i: prose(i, 60) for i in range(1, 200)}
    rows = [(i, t, "en", f"s{i % 2}") for i, t in good.items()]
    rows += [(300 + i, t + " click win free prize", "en", "s0") for i, t in enumerate(prose(900 + i, 40) for i in range(100))]
    rows += [(500, good[7], "en", "s1"), (501, f"{good[8]} more", "en", "s1"), (502, f"{prose(77_000, 20)} {item} {prose(78_000, 20)}", "en", "s1"), (None, prose(79_000, 60), "en", None)]
    clashing = [(*r, "key", 1, 2, 3, [4]) for r in rows]
    documents = spark.createDataFrame(clashing, "doc_id bigint, text string, lang string, source string, key string, k int, s int, copy int, copies array<int>")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i, *_ in rows if i is not None and i < 400 and i % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, table = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.materialize(stage(spark, table, str(tmp_path)), "test-stage")
        assert table.columns == documents.columns
        kept[name] = Counter(r.doc_id for r in table.collect())
    ids = {name: set(found) for name, found in kept.items()}
    rejected = {i for i in ids["quality classifier"] if i is not None and 300 <= i < 400}
    assert len(rejected) < 5 and len(ids["quality classifier"] & good.keys()) > 195
    assert {500, 501} & ids["near duplicates"] == set() and {7, 8, 502, None} <= ids["near duplicates"] | {7, 8}
    assert ids["near duplicates"] - ids["benchmark decontamination"] == {502}
    assert ids["mixing"] <= ids["benchmark decontamination"] and max(kept["mixing"].values()) > 1
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in encoded) == kept["mixing"]
    ordered = sorted(encoded, key=lambda r: r.start)
    assert [r.start for r in ordered] == list(np.cumsum([0, *[r.n_tokens for r in ordered[:-1]]]))

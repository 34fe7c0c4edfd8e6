"""Licence scan: paragraphs of documents that state a licence, and which family of licences it is.

Texts are split into paragraphs at blank lines; wrapped lines are joined.  Notices often stand inside a longer
paragraph, so its sentences are scored one by one.  Only sentences with one of ``LICENCE_WORDS``, which every notice
holds, are looked at.  They are scored by a logistic regression over words and word pairs, one class for each
licence family, one for other licences and one for ordinary text.  The model is sparse: it is a small
table of words with their weights, joined with the words of the sentences.  A family counts only if its
probability reaches a threshold, calibrated so that notices of other licences, kept out of training,
stay below it, and if the sentence is confirmed by comparison with the family's notices: it must hold at
least ``MIN_SHARE`` of the five-word windows of one of them.  What fails either test is reported as
``unknown``, unless the paragraph also names a family.

The model is trained on the notices below and on a bounded sample of lines without licence words.
Null and empty texts have no paragraphs; one that comes several times in a document is reported each
time, under its own number.  Rows are told apart by id and text, so those without an id, or with the same
one, are scanned like any others; equal rows are reported once each.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesrecon.llm.storage import corpus_table, materialize

MIN_SHARE = 0.8
WINDOW_WORDS = 5
SAMPLE_LINES = 2000
TEXT, UNKNOWN = "text", "unknown"

# Notices by which works name their licence, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.",
        "Released under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program may be redistributed under the terms of the GNU Affero General Public License.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.",
    ],
    UNKNOWN: [
        "Copyright by the author. All rights reserved.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "Distributed under the Boost Software License, Version 1.0.",
        "This software is proprietary and may not be copied without a written license.",
        "Licensed under the terms of the company license agreement.",
    ],
}
# Notices of further licences, which calibrate how sure the model must be of a family.
OTHER_NOTICES = [
    "Licensed under the European Union Public License, version 1.2.",
    "Released under the Artistic License 2.0.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
    "Distributed under the terms of the Python Software Foundation License.",
    "Licensed under the Microsoft Public License.",
    "Released under the zlib License.",
]
# Words of which every notice above holds one.
LICENCE_WORDS = "(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|free software|redistribut|permission"


def line_words(line: str) -> Column:
    """The lower-cased words of a line; version numbers and hyphenated names stay whole."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def terms(words: Column) -> Column:
    """Distinct words and pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("line")) for family, texts in NOTICES.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def document_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of every line that is not blank."""
    return documents.select("doc_id", F.explode(F.split("text", r"\r?\n")).alias("line")).where(F.trim("line") != "")


def paragraphs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``paragraph_number``, from 0, and ``paragraph``: its text between blank lines, on one line."""
    split = F.split("text", r"(?:\r?\n[ \t]*){2,}")
    rows = documents.select("*", F.posexplode(split).alias("paragraph_number", "paragraph"))
    return rows.withColumn("paragraph", F.trim(F.regexp_replace("paragraph", r"\s+", " "))).where("paragraph != ''")


def sentences(rows: DataFrame) -> DataFrame:
    """``rows`` with ``line_number`` and ``line``: the sentences of each paragraph, which end before a capital letter."""
    return rows.select("*", F.posexplode(F.split("paragraph", r"(?<=[.!?:;][\"')\]]?) (?=[\p{Lu}\"(])")).alias("line_number", "line"))


def fit(spark: SparkSession, documents: DataFrame) -> tuple[DataFrame, list[str], list[float], float]:
    """Train the line classifier: ``(weights of terms, classes, biases, threshold of a family)``."""
    without = documents.where(F.col("text").isNotNull() & ~F.col("text").rlike(LICENCE_WORDS))
    chosen = without.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_LINES // 10)
    plain = documents.join(F.broadcast(chosen), "doc_id", "left_semi")
    ordinary = document_lines(plain).groupBy("doc_id").agg(F.slice(F.collect_list("line"), 1, 10).alias("some")).select(F.lit(TEXT).alias("family"), F.explode("some").alias("line"))
    rows = materialize(_notices(spark).unionByName(ordinary).withColumn("terms", terms(line_words("line"))), "licence-examples")
    classes = [TEXT, *NOTICES]
    numbered = rows.withColumn("label", F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1)
    numbered = numbered.withColumn("weight", F.when(F.col("family") == TEXT, 0.05).otherwise(1.0))
    wanted = rows.where(F.col("family") != TEXT).select("terms")
    counter = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(wanted)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60, weightCol="weight", standardization=False).fit(counter.transform(numbered))
    matrix, biases = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    used = np.flatnonzero(np.abs(matrix).max(axis=0) > 1e-6)
    table = F.inline(F.array(*[F.struct(F.lit(counter.vocabulary[i]).alias("term"), F.array(*map(F.lit, matrix[:, i].tolist())).alias("weights")) for i in used]))
    weights = materialize(spark.range(1).select(table), "licence-weights")
    others = spark.range(1).select(F.posexplode(F.array(*map(F.lit, OTHER_NOTICES))).alias("line_number", "line"))
    top = classify(others, ["line_number"], weights, classes, biases.tolist()).where(~F.col("family").isin(TEXT, UNKNOWN)).agg(F.max("probability")).first()[0]
    return weights, classes, biases.tolist(), min(max(top or 0.0, 0.5), 0.9)


def classify(lines: DataFrame, keys: list[str], weights: DataFrame, classes: list[str], biases: list[float]) -> DataFrame:
    """``(keys..., family, probability)`` of the lines of which the model knows any term; the keys name a line."""
    known = lines.select(*keys, F.explode(terms(line_words("line"))).alias("term")).join(F.broadcast(weights), "term")
    sums = [F.sum(F.element_at("weights", i + 1)).alias(f"s{i}") for i in range(len(classes))]
    scores = known.groupBy(*keys).agg(*sums)
    parts = F.array(*[F.exp(F.col(f"s{i}") + b) for i, b in enumerate(biases)])
    best = scores.withColumn("parts", parts).withColumn("top", F.array_max("parts"))
    return best.select(
        *keys,
        F.element_at(F.array(*map(F.lit, classes)), F.array_position("parts", F.col("top")).cast("int")).alias("family"),
        (F.col("top") / F.aggregate("parts", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
    )


def _windows(words: Column) -> Column:
    last = F.greatest(F.size(words) - WINDOW_WORDS, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.concat_ws(" ", F.slice(words, i, WINDOW_WORDS))))


def find_licences(documents: DataFrame) -> DataFrame:
    """Paragraphs of ``documents`` (doc_id, text) that state a licence, one row for each family that they name.

    Columns: doc_id, paragraph_number, family (``unknown`` if none is confirmed), likely_family, probability,
    similarity (share of the nearest notice's windows that the sentence holds) and paragraph.
    """
    spark = documents.sparkSession
    weights, classes, biases, threshold = fit(spark, documents)
    # Equal rows get a number each.
    held = documents.select("doc_id", "text").where(F.col("text").rlike(LICENCE_WORDS)).withColumn("row", F.monotonically_increasing_id())
    stating = paragraphs(held).where(F.col("paragraph").rlike(LICENCE_WORDS)).select("row", "doc_id", "paragraph_number", "paragraph")
    lines = materialize(sentences(stating).where(F.col("line").rlike(LICENCE_WORDS)), "licence-lines")
    keys = ["row", "paragraph_number", "line_number"]
    stated = classify(lines, keys, weights, classes, biases).where(F.col("family") != TEXT)
    with_text = lines.join(stated, keys).withColumn("windows", _windows(line_words("line")))
    notices = _notices(spark).select("family", _windows(line_words("line")).alias("notice"))
    notices = notices.groupBy("family").agg(F.collect_list("notice").alias("notices"))
    compared = with_text.join(F.broadcast(notices), "family")
    share = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("windows"))) / F.size(n)))
    confirmed = (F.col("probability") >= threshold) & (F.col("similarity") >= MIN_SHARE)
    judged = compared.withColumn("similarity", share).withColumn("named", F.when(confirmed & (F.col("family") != UNKNOWN), F.col("family")))
    best = judged.groupBy("row", "paragraph_number", "named").agg(
        F.max_by(F.struct("doc_id", F.col("family").alias("likely_family"), "probability", "similarity", "paragraph"), F.struct("similarity", "probability", "line_number")).alias("best")
    )
    one = Window.partitionBy("row", "paragraph_number")
    told = best.withColumn("families", F.count("named").over(one)).where("named is not null or families = 0")
    return told.select("best.doc_id", "paragraph_number", F.coalesce("named", F.lit(UNKNOWN)).alias("family"), "best.likely_family", "best.probability", "best.similarity", "best.paragraph")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that all documents state, see :func:`find_licences`."""
    return find_licences(corpus_table(spark, data_dir, "documents", ["doc_id", "text"]))

"""Find license phrases and notices in texts by diagonal voting.

Every two neighbouring words of a document are hashed and joined with the
places of the same two words in the templates. A match votes for a diagonal:
the document position minus the template position. All votes of an unchanged
copy fall on one diagonal; inserted or missing words shift the rest of a copy
to a neighbouring one. Neighbouring diagonals are therefore merged into spans,
and a span counts when it holds enough of its template.

Two kinds of templates are searched: phrases, which must stand word for word,
and notices, which may differ a little (``min_match`` of their word pairs).
NULL and empty texts have no words and no labels. Repeated rows are scanned
together and get the same result each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import plain_words

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The wording by which each license asks to be named, without names and years.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


#: The columns that name a template.
TEMPLATE = ["template", "label", "exact", "n_pairs"]
#: Marks the row that stands for a document rather than a match.
DOCUMENT = "<document>"


def template_pairs(
    spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]
) -> DataFrame:
    """One row per pair of neighbouring words of each template, with its place.

    The pair of two NULLs is added; only the end of a document matches it.
    """
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words = text.split()
            if len(words) < 2:
                raise ValueError(f"a template needs two words or more: {text!r}")
            for at, (first, second) in enumerate(zip(words, words[1:], strict=False)):
                rows.append((text, label, exact, len(words) - 1, at, first, second))
    rows.append(("", DOCUMENT, True, 1, 0, None, None))
    return spark.createDataFrame(
        rows,
        "template string, label string, exact boolean, n_pairs int, at int, first string, second string",
    ).select(*TEMPLATE, "at", F.xxhash64("first", "second").alias("pair"))


def diagonals(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Votes of each document (doc_id, content) for each template and diagonal.

    One row labelled ``DOCUMENT`` stands for the document itself: it comes from
    the pair of two NULLs behind the last word, so its diagonal is the number of
    words, and its count is the number of identical rows.
    """
    words = docs.select("doc_id", "content", plain_words(F.col("text")).alias("words"))
    ended = words.withColumn("words", F.concat("words", F.array(F.lit(None).cast("string"))))
    rolling = ended.select(
        "doc_id", "content", "words", F.posexplode_outer("words").alias("place", "first")
    )
    hashed = rolling.select(
        "doc_id",
        "content",
        "place",
        F.xxhash64("first", F.get("words", F.col("place") + 1)).alias("pair"),
    )
    # The templates are a short list given by the caller, so every task can hold them.
    return (
        hashed.join(F.broadcast(pairs), "pair")
        .groupBy("doc_id", "content", *TEMPLATE, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("found"), F.count("*").alias("votes"))
    )


def find_spans(diagonals: DataFrame, min_match: float, max_shift: int) -> DataFrame:
    """Verified spans: label, start and the share of the template found (match).

    A phrase needs all its pairs on one diagonal. For notices, diagonals at most
    ``max_shift`` apart are merged, and each template place counts once. Rows
    that stand for documents stay as they are.
    """
    span = ["doc_id", "content", *TEMPLATE]
    in_order = Window.partitionBy(*span).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > max_shift)
    return (
        diagonals.withColumn("new_span", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new_span").over(in_order))
        .groupBy(*span, "span")
        .agg(
            F.min("diagonal").alias("start"),
            F.max("votes").alias("votes"),
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"),
        )
        .withColumn("match", F.col("n_found") / F.col("n_pairs"))
        .where(F.col("match") >= F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(min_match)))
    )


def _labels(when: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("label")))), ",")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_match: float = 0.8,
    max_shift: int = 3,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licenses it names.

    Returns doc_id, n_words, n_base (places where a phrase stands), first_word
    and last_word (their first and last start, NULL without any), base_labels
    (of phrases), labels (of phrases and notices) and score (the best match:
    1 for a phrase, the share of word pairs found for a notice, else 0).
    """
    pairs = template_pairs(docs.sparkSession, phrases, notices)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    spans = find_spans(diagonals(keyed, pairs), min_match, max_shift)
    document, phrase = F.col("label") == DOCUMENT, F.col("exact") & (F.col("label") != DOCUMENT)
    start = F.col("start").cast("long")
    found = spans.groupBy("doc_id", "content").agg(
        F.max(F.when(document, start)).alias("n_words"),
        F.max(F.when(document, F.col("votes"))).cast("int").alias("copies"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, start)).alias("first_word"),
        F.max(F.when(phrase, start)).alias("last_word"),
        _labels(phrase).alias("base_labels"),
        _labels(~document).alias("labels"),
        F.coalesce(F.max(F.when(~document, F.col("match"))), F.lit(0.0)).alias("score"),
    )
    columns = [c for c in found.columns if c not in ("content", "copies")]
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)

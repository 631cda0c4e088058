"""License phrases and notices in documents, found by voting on diagonals.

A template is a phrase or a standard notice, cut into words.  Every two
neighbouring words of every document are hashed and joined with the
templates' word pairs.  A hit votes for the diagonal (word position in the
document less position in the template) on which a copy would lie.  Where all
pairs of a phrase vote, the phrase stands there word for word.  For longer
notices, votes of neighbouring diagonals are merged, so that a copy with words
added or left out still counts.  Votes only propose a span; it is verified by
the different template words it covers, and the notice is found when enough of its
words stand there.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z in lower case.  A null or empty text has no words and no labels.  Repeated
ids are one document each only if their rows differ in position; every row
gives one result.  An empty table gives none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tokens import slices, text_list

# Phrases that name a license, and the labels they give.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Openings of standard license notices, and the labels they give.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
]

# Share of a notice's words that a document must cover, and how many
# words may be added or missing between two covered stretches.
NOTICE_SHARE = 0.88
NEIGHBOURS = 2

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Template:
    words: str
    label: str
    exact: bool


TEMPLATES = [Template(w, n, True) for w, n in PHRASES] + [Template(w, n, False) for w, n in NOTICES]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word."""
    words = _WORDS.findall(text.encode().lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every two neighbouring words."""
    return (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]).view(np.int64)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = [word_hashes(t) for t in text_list(batch.column(1))]
        pairs = [pair_hashes(w) for w in words]
        ends = np.cumsum([0, *map(len, pairs)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(list(map(len, words)), pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pairs)))],
            ["row", "n_words", "pairs"])


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``; of the phrases ``n_base``
    (places), ``first_word``, ``last_word`` and ``base_labels``; ``labels`` of
    phrases and notices together; ``score``, the largest share of a template's
    words covered, or 0 without labels."""
    spark, templates = docs.sparkSession, TEMPLATES if templates is None else templates
    rows = [(t, k, int(h), len(x.words.split()) - 1) for t, x in enumerate(templates)
            for k, h in enumerate(pair_hashes(word_hashes(x.words)))]
    positions = spark.createDataFrame(rows, "template int, place int, pair bigint, pairs int")
    names = spark.createDataFrame([(t, x.label, x.exact) for t, x in enumerate(templates)],
                                  "template int, label string, exact boolean")
    kind = docs.schema[id_col].dataType.simpleString()
    read = (docs.select(F.struct(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("at")).alias("row"),
                        F.col(text_col).cast("string").alias("text"))
                .mapInArrow(_pairs, f"row struct<doc_id:{kind},at:bigint>, n_words bigint, pairs array<bigint>"))
    # Every document keeps its first pair, found or not, so that it keeps a row.
    hits = (read.select("row", "n_words", F.posexplode_outer("pairs").alias("word", "pair"))
                .join(F.broadcast(positions), "pair", "left")  # as many rows as the templates have words
                .where(F.col("template").isNotNull() | (F.coalesce("word", F.lit(0)) == 0)))
    lines = hits.groupBy("row", "n_words", "template", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.max("pairs").alias("pairs"))  # as many places as the template has
    # Neighbouring diagonals of one template in one document form a run.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS, F.lit(True))
    lines = lines.join(F.broadcast(names), "template", "left").withColumn(
        "run", F.sum((apart | F.col("exact")).cast("int")).over(order))
    spans = lines.select("*", F.explode_outer("places").alias("place")).groupBy(
        "row", "n_words", "template", "label", "exact", "run").agg(
        F.collect_set("place").alias("places"), F.max("pairs").alias("pairs"), F.min("diagonal").alias("start"))
    covered = F.size(F.array_union("places", F.transform("places", lambda place: place + 1)))
    spans = spans.withColumn("share", covered / (F.col("pairs") + 1))
    found = F.when(F.col("exact"), F.col("share") >= 1).otherwise(F.col("share") >= NOTICE_SHARE)
    base = found & F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"), labels(base).alias("base_labels"),
        labels(found).alias("labels"), F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).select("row.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")

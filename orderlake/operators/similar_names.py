"""Pairs of texts that share most of their words, without comparing all pairs.

Two sets can only be similar enough if they share one of their rarest words:
a set of n words that shares a part t of them with another keeps at least one
shared word among its n - ceil(t * n) + 1 rarest.  So only these words are
indexed and joined, and each candidate is then verified on its whole sets.
Frequent words, which would pair almost everything, never enter the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import normal_text


def word_sets(texts: DataFrame, column: str) -> DataFrame:
    """Distinct non-null texts with the sorted set of their words, in Unicode
    NFC and lower case; texts without words are left out."""
    words = F.array_sort(F.array_distinct(F.split(normal_text(column), " ")))
    named = texts.select(column).where(F.col(column).isNotNull()).distinct().withColumn("words", words)
    return named.where(F.col("words") != F.array(F.lit("")))


def _rarest_words(sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``words`` and, one a row, those of its rarest words that a similar set must share."""
    each = sets.select("words", F.explode("words").alias("word")).join(counts, "word")
    ranked = each.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    size = F.size("words")
    needed = F.ceil(size * percent / F.lit(100)).cast("int")
    return ranked.select("words", F.explode(F.slice("ranked", 1, size - needed + 1)).alias("rare")) \
                 .select("words", F.col("rare.word").alias("word"))


def similar_texts(left: DataFrame, left_column: str, right: DataFrame, right_column: str, percent: int = 60) -> DataFrame:
    """Pairs of texts whose shared words are at least ``percent`` of their
    different words, with that part as ``similarity``.  Texts with the same
    words are compared once."""
    lefts, rights = word_sets(left, left_column), word_sets(right, right_column)
    sets = lefts.select("words").distinct(), rights.select("words").distinct()
    counts = sets[0].unionByName(sets[1]).select(F.explode("words").alias("word")).groupBy("word") \
                    .agg(F.count(F.lit(1)).alias("sets"))
    rare_left, rare_right = (_rarest_words(s, counts, percent) for s in sets)
    pairs = (rare_left.withColumnRenamed("words", "left_words")
                      .join(rare_right.withColumnRenamed("words", "right_words"), "word")
                      .select("left_words", "right_words").distinct())
    shared = F.size(F.array_intersect("left_words", "right_words"))
    either = F.size("left_words") + F.size("right_words") - shared
    close = pairs.where(shared * 100 >= either * percent).withColumn("similarity", shared / either)
    return (close.join(lefts.withColumnRenamed("words", "left_words"), "left_words")
                 .join(rights.withColumnRenamed("words", "right_words"), "right_words")
                 .select(left_column, right_column, "similarity"))

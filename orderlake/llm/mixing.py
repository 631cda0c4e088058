"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a share of the word budget by its weight, at most
``max_repeat`` times its own size; what a capped source leaves is shared
again.  Every document of a source is taken as often as fits its target
evenly, and the rest of the budget is met by a subset: documents are counted
by exact length, most of the budget is spread evenly over the lengths, and a
bounded-knapsack dynamic programme over a bitset picks lengths whose words sum
to what is left.  Which documents of a length are taken is a seeded choice, so
reruns agree.

Null texts and blank texts have no words and are taken once.  A null source is
a source of its own.  Repeated rows count each.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import free_names, running_total, stored, word_count

# Words that the even spread leaves for the dynamic programme to place exactly.
RESERVE = 4_096


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  The
    level (words per unit of weight) is raised until the capped sources stay
    the same; each round is one small aggregate.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sizes = stored(sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeat), "sources")
    budget = (sizes.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * level
        row = sizes.agg(F.count_if(full).alias("capped"), F.sum(F.when(full, F.col("cap")).otherwise(0)).alias("words"),
                        F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if row.capped == capped or not row.weight:
            break
        capped, level = row.capped, (budget - row.words) / row.weight
    return sizes.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to
    ``budget`` or closely below it.

    What the even spread leaves goes to single documents of the lengths with
    the largest fractions.  If the lengths then left over can't meet the budget
    exactly, the longest ones are tried first instead, and the closer sum wins.
    """
    total = int((lengths * counts).sum())
    exact = counts * (max(0, budget - RESERVE) / total if total else 0.0)
    even = np.floor(exact).astype(np.int64)
    best, least = even, budget + 1
    for order in (np.lexsort((-lengths, even - exact)), np.argsort(-lengths, kind="stable")):
        take, left = even.copy(), budget - int((even * lengths).sum())
        for i in order:
            if take[i] < counts[i] and 0 < lengths[i] <= left - RESERVE:
                take[i] += 1
                left -= int(lengths[i])
        short = _fill(take, lengths, counts, left)
        if short < least:
            best, least = take, short
        if not short:
            break
    return best


def _fill(take: np.ndarray, lengths: np.ndarray, counts: np.ndarray, left: int) -> int:
    """Add documents to ``take`` whose words sum to ``left`` or as closely below
    it as free ones allow; returns the words still missing."""
    reach, mask, steps = 1, (1 << left + 1) - 1, []
    for i in np.argsort(lengths, kind="stable"):
        length = int(lengths[i])
        if not 0 < length <= left:
            continue
        free, part = min(int(counts[i] - take[i]), left // length), 1
        while free > 0:
            part = min(part, free)
            steps.append((i, part, reach))
            reach |= (reach << length * part) & mask
            free, part = free - part, part * 2
        if reach >> left & 1:
            break
    at = reach.bit_length() - 1
    short = left - at
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= int(lengths[i]) * part
    return short


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document of one source, and extra ones, by length."""
    size, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
    copies = int(target // size) if size else 1
    rows = rows.sort_values("size")
    extra = choose_counts(rows["size"].to_numpy(), rows["docs"].to_numpy(), int(round(target)) - copies * size) \
        if size else np.zeros(len(rows), np.int64)
    return pd.DataFrame({"source": rows.source, "size": rows["size"], "docs": rows["docs"], "copies": copies, "extra": extra})


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeat: int = 2,
        seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All columns of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (words the source should give) and ``copies`` (how often the mix
    takes the document).  Clashing names are extended with underscores.
    """
    size, whole, target, copies, extra, rank, alike, from_source, of_size = free_names(
        docs, "size", "source_size", "target", "copies", "_extra", "_rank", "_alike", "_source", "_size")
    docs = docs.withColumn(size, word_count(text_col))
    counts = stored(docs.groupBy(F.col(source_col).alias("source"), F.col(size).alias("size"))
                        .agg(F.count(F.lit(1)).alias("docs")), "lengths")
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")),
                             weights, total_share, max_repeat)
    other = targets.withColumnRenamed("source", "_source")
    with_target = counts.join(other, counts["source"].eqNullSafe(other["_source"])).drop("_source")
    kind = docs.schema[source_col].dataType.simpleString()
    plan = with_target.groupBy("source").applyInPandas(
        _plan_source, f"source {kind}, size bigint, docs bigint, copies bigint, extra bigint")
    plan = stored(plan.join(other, plan["source"].eqNullSafe(other["_source"])).select(
        F.col("source").alias(from_source), F.col("size").alias(of_size), F.col("docs").alias(alike),
        F.col("copies").alias(copies), F.col("extra").alias(extra), F.col("source_size").alias(whole),
        F.col("target").alias(target)), "mix")
    same = docs[source_col].eqNullSafe(plan[from_source]) & (docs[size] == plan[of_size])
    planned = docs.join(plan, same).drop(from_source, of_size)
    ranked = running_total(planned, [source_col, size], F.lit(1), [F.xxhash64(F.lit(seed), id_col), id_col], rank,
                           F.col(alike))
    taken = F.when(F.col(size) == 0, 1).otherwise(F.col(copies) + (F.col(rank) < F.col(extra)).cast("int"))
    return ranked.select(*docs.columns, whole, target, taken.cast("bigint").alias(copies))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as ``mix`` takes it."""
    found = mix(docs, **options)
    copies = found.columns[-1]
    return found.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))).select(*docs.columns)

"""Document fingerprints from terms of middling frequency.

A lexicon keeps the terms whose inverse document frequency lies in a chosen
band: neither the words every document has nor those that only one has.  A
document's distinct terms in the lexicon are sorted and hashed, once for each
of several randomised subsets of the lexicon.  Subsets keep from all of it down
to a small share, so that two documents which differ in a few words still
agree on most subsets, and half-alike ones on some.

Terms are words in lower case (A-Z).  Every fingerprint has a second part made
from all terms.  It is what counts when one of two documents has too few
lexicon terms to tell it from others.  A document without terms has an all-zero
fingerprint.
Equal texts have equal fingerprints.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tokens import slices, text_list

# Shares of all documents between which a term's document frequency must lie.
# The lower one bounds the lexicon: at most the mean number of distinct terms
# of a document, divided by it.
RAREST, COMMONEST = 0.001, 0.05

# Subsets of the lexicon: one keeps every term, twelve each one in 8, 32, 128 and 512.
LEVELS = [(1, 1), (8, 12), (32, 12), (128, 12), (512, 12)]
# Those of all terms; documents that need them are short or have few known words.
PLAIN_LEVELS = LEVELS[:3]

# Subsets of a level that must hold a term before the level counts.
LEAST_USED = 4

# Lexicon terms that two documents must have to be compared by them.
LEAST_TERMS = 4

# Distinct terms a task counts before it hands the counts on.
HELD_TERMS = 2_000_000


def terms(text: str) -> np.ndarray:
    """Hashes of a text's distinct terms, ascending."""
    words = set(text.encode().lower().split())
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


def learn_lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST,
                  commonest: float = COMMONEST) -> np.ndarray:
    """Hashes of the terms in the band, ascending, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["term", "n"])

        held, size = [], 0
        for batch in slices(batches):
            for text in text_list(batch.column(0)):
                held.append(terms(text))
                size += len(held[-1])
            if size >= HELD_TERMS:
                yield merged()
                held, size = [], 0
        if held:
            yield merged()

    total = docs.count()
    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "term bigint, n bigint")
    band = counts.groupBy("term").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= rarest * total) & (F.col("n") <= max(1.0, commonest * total)))
    return np.sort(np.array([r.term for r in band.select("term").toLocalIterator()], np.int64).view(np.uint64))


def _subset_hashes(own: np.ndarray, levels: list[tuple[int, int]]) -> list[int]:
    """One 32-bit hash of the terms in each subset; 0 where there are none."""
    one_in = np.repeat(*np.array(levels).T).astype(np.uint64)[:, None]
    salts = np.arange(1, len(one_in) + 1, dtype=np.uint64)[:, None]
    draws = (own[None, :] ^ salts) * np.uint64(0x9E3779B97F4A7C15)
    draws ^= draws >> np.uint64(29)
    draws *= np.uint64(0xBF58476D1CE4E5B9)
    kept = (draws >> np.uint64(40)) % one_in == 0
    return [xxhash.xxh32_intdigest(own[k].tobytes()) or 1 if k.any() else 0 for k in kept]


def fingerprint(text: str, lexicon: np.ndarray) -> np.ndarray:
    """The number of lexicon terms (up to ``LEAST_TERMS``), then the hashes of
    the subsets of lexicon terms, then those of all terms."""
    own = terms(text)
    known = own[:0]
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)
        known = own[lexicon[at] == own]
    return np.array([min(len(known), LEAST_TERMS), *_subset_hashes(known, LEVELS), *_subset_hashes(own, PLAIN_LEVELS)],
                    np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the subsets in which either document has a
    term, at the level where it is largest: dense subsets tell near copies
    apart, sparse ones see what half-alike documents have in common."""
    if np.array_equal(a, b):
        return 1.0
    by_lexicon = min(a[0], b[0]) >= LEAST_TERMS
    levels, start = (LEVELS, 1) if by_lexicon else (PLAIN_LEVELS, 1 + sum(n for _, n in LEVELS))
    best = 0.0
    for _, subsets in levels:
        own, other = a[start:start + subsets], b[start:start + subsets]
        used = int(((own != 0) | (other != 0)).sum())
        if used >= LEAST_USED:
            best = max(best, int(((own == other) & (own != 0)).sum()) / used)
        start += subsets
    return best


def _in_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in blocks of ascending ids, each followed by the next block's
    first one (``last`` true), so that every document meets its successor."""
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    ids = docs.select("doc_id").withColumn("block", block_of("doc_id"))
    firsts = [r[0] for r in ids.groupBy("block").agg(F.min("doc_id").alias("first"), F.min("block").alias("at"))
                               .orderBy("at").select("first").collect()]  # one row per block
    before = docs.sparkSession.createDataFrame(
        [(first, k - 1 if k else len(firsts) - 1) for k, first in enumerate(firsts)], "first bigint, before int")
    numbers = np.array(firsts, np.int64)

    @F.arrow_udf("int")
    def number_of(ids: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(numbers, ids.to_numpy(zero_copy_only=False), side="right") - 1).astype(np.int32))

    own = F.struct(number_of("doc_id").alias("block"), F.lit(False).alias("last"))
    follows = F.struct(F.col("before").alias("block"), F.lit(True).alias("last"))
    return (docs.join(F.broadcast(before), F.col("doc_id") == F.col("first"), "left")  # one row per block
                .withColumn("at", F.explode(F.when(F.col("first").isNull(), F.array(own)).otherwise(F.array(own, follows))))
                .select("at.block", "at.last", "doc_id", "text")
                .repartitionById(parts, F.col("block")).sortWithinPartitions("block", "last", "doc_id"))


def compare_with_next(docs: DataFrame, lexicon: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, an edited copy, and compare with its successor.

    The edited copy has the last half of its characters replaced by as many
    from the start of the next document by id (the first one follows the
    last).  Returns ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = None  # block, id, text and fingerprint of the document before
        for batch in slices(batches):
            rows = []
            for block, last, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = fingerprint(text, lexicon)
                if earlier and earlier[0] == block:
                    _, before, old, old_print = earlier
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    new_print = fingerprint(edited, lexicon)
                    rows.append((before, len(old), edited, old_print.astype(">u4").tobytes().hex(),
                                 new_print.astype(">u4").tobytes().hex(), likeness(old_print, new_print),
                                 likeness(old_print, own)))
                earlier = None if last else (block, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return _in_blocks(docs, id_col, text_col).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")

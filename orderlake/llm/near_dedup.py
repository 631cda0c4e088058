"""Near-duplicate documents by circulant MinHash, with every link confirmed.

A document is the set of its word shingles.  Two fixed permutations of the
32-bit numbers generate all signature coordinates: the first scatters the
shingles, the second is shifted by one place for each further coordinate.
Documents that agree on a band of coordinates share a bucket and may be alike;
a link counts once the exact Jaccard similarity of the whole sets confirms it.

A bucket of alike documents is never expanded into all its pairs:

1. Documents with equal sets form a class, and one stands for all.
2. In each bucket every class is compared with the smallest one only, and
   confirmed links are closed into components.
3. A bucket whose classes all lie in one component is done.  In the others,
   classes of different components are compared, unless they can't be alike:
   the shingles that no other open class has bound a class's similarity to
   any, and whole signatures that differ too much rule a pair out.

With the default bands a pair at the threshold is missed about three times in
a million; the signature test has a similar error.

Null, empty and blank texts have no shingles and no links.  A text with fewer
words than a shingle has them all as one.  Of rows with the same id, links are
found for each and shared.  An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import free_names, stored
from orderlake.llm.tokens import slices, text_list
from orderlake.operators.graph import connected_components

BANDS, BAND_ROWS = 32, 5
# Coordinates of a whole signature, the bands' and further ones, and how far
# below the threshold their share of equal ones may lie (about 4.7 deviations).
COORDINATES = 320
SIGNATURE_SLACK = 0.105


def shingle_set(text: str, words: int) -> np.ndarray:
    """Distinct hashes of the runs of ``words`` words of a text, ascending; A-Z in lower case."""
    parts = text.encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    count = len(parts) - width + 1
    out = hashes[:count].copy()
    for k in range(1, width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out += hashes[k:k + count]
    return np.unique(out)


def _scatter(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 32-bit numbers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set: coordinate k is the least place that the
    second permutation, shifted by k, gives any shingle the first has scattered."""
    first = _scatter((shingles ^ shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), 512):
        np.minimum(least, _scatter(first[None, at:at + 512] + _SHIFTS).min(1), out=least)
    return least


def _sign(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, bands = [], [], []
            for text in text_list(batch.column(1)):
                own = shingle_set(text, words)
                sizes.append(len(own))
                keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                rows = signature(own)[:BANDS * BAND_ROWS].reshape(BANDS, -1) if len(own) else []
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), k) - (1 << 63) for k, r in enumerate(rows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n", "set_key", "bands"])
    return run


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole shingle sets, and signatures whose values carry their place."""
    places = np.arange(COORDINATES, dtype=np.int64) << 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [shingle_set(t, words) for t in text_list(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64())),
                 pa.array([places | signature(s) for s in own], pa.list_(pa.int64()))], ["node", "shingles", "places"])
    return run


def _alike(common: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (one + other - common)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose whole sets are alike."""
    one = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    other = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(one, "src").join(other, "dst")
                 .where(_alike(common, F.size("a"), F.size("b"), percent)).select("src", "dst"))


def _open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a bucket and may still be alike."""
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
                   .where("low < high").select("bucket")
    members = stored(members.join(mixed, "bucket", "left_semi"), "open_members")
    open_sets = sets.join(members.select("node").distinct(), "node", "left_semi")
    lonely = (open_sets.select("node", F.explode("shingles").alias("shingle"))
                       .groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n"))
                       .where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    bounded = (open_sets.join(lonely, "node", "left")
                        .select("node", "places", F.size("shingles").alias("n"),
                                (F.size("shingles") - F.coalesce("own", F.lit(0))).alias("shared"))
                        .where(100 * F.col("shared") >= percent * F.col("n")))
    buckets = members.groupBy("node", "component").agg(F.array_sort(F.collect_list("bucket")).alias("buckets"))
    rows = stored(buckets.join(bounded, "node").withColumn("bucket", F.explode("buckets")), "open_rows")
    a, b = rows.alias("a"), rows.alias("b")
    common = F.least("a.shared", "b.shared")
    # A pair counts in the first bucket that both are in.
    return a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.component") != F.col("b.component"))
                  & _alike(common, F.col("a.n"), F.col("b.n"), percent)
                  & (F.array_intersect("a.buckets", "b.buckets")[0] == F.col("a.bucket"))
                  & (F.size(F.array_intersect("a.places", "b.places")) >= (percent / 100 - SIGNATURE_SLACK) * COORDINATES)
                  ).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    least id that links of at least ``percent`` similarity reach from it.

    Rows that share an id, or have none, are linked by their own texts.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    if texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _group_texts(texts, words, percent)
    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()), "rows")
    found = _group_texts(rows.select(F.col("row").alias("doc_id"), "text"), words, percent)
    named = found.withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row")
    least = named.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"))


def _group_texts(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` of texts with unique ids."""
    signed = stored(texts.mapInArrow(_sign(words), "doc_id bigint, n bigint, set_key binary, bands array<bigint>"),
                    "signatures")
    same = signed.where("set_key is not null").groupBy("set_key")
    members = same.agg(F.min(F.struct("doc_id", "bands")).alias("least")).select(
        F.col("least.doc_id").alias("node"), F.explode("least.bands").alias("bucket"))
    firsts = members.groupBy("bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(firsts.select("bucket", "first"), "bucket"), "buckets")
    sets = stored(texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                       .mapInArrow(_sets(words), "node bigint, shingles array<bigint>, places array<bigint>"), "sets")
    stars = members.where("first < node").select(F.col("first").alias("src"), F.col("node").alias("dst")).distinct()
    links = _confirm(stars, sets, percent)
    components = connected_components(links)

    placed = members.join(components, "node", "left").select(
        "node", "bucket", F.coalesce("component", "node").alias("component"))
    more = stored(_confirm(_open_pairs(placed, sets, percent), sets, percent), "more_links")
    if not more.isEmpty():
        stars = components.where("node != component").select(F.col("node").alias("src"), F.col("component").alias("dst"))
        components = connected_components(stars.unionByName(more))
    classes = same.agg(F.min("doc_id").alias("node"))
    return (signed.join(classes, "set_key", "left").join(components, "node", "left")
                  .select("doc_id", F.col("n").alias("n_shingles"),
                          F.coalesce("component", "node", "doc_id").alias("component_id")))


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The document with the least id of each group, with all its columns.

    Of rows with the same id, one stays.  Rows without an id can't be told
    apart and all stay.
    """
    dropped = near_duplicates(docs.where(F.col(id_col).isNotNull()), words, percent, id_col, text_col) \
        .groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")) \
        .where("not stays").select(F.col("doc_id").alias("_dropped"))
    row, = free_names(docs, "_row")
    rest = docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
    own = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return rest.withColumn(row, own).dropDuplicates([id_col, row]).select(*docs.columns)

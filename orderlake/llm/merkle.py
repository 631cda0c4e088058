"""A Merkle tree over a corpus, to prove or refute that documents are unchanged.

Every document is a leaf: the SHA-256 of its fields.  The documents of a source
are ordered by id, and every three consecutive hashes are hashed together until
one is left, the subroot of the source.  Subroots, ordered by source, are joined
in the same way and give the root.  The built levels are stored as node rows,
each with the hashes of its children and a link to its parent.

To check documents, a recursive query climbs from each one's leaf to the root:
at every node it notes the siblings and folds the document's present hash into
theirs.  The document is unchanged when it arrives at the stored root.

A null field differs from an empty one.  Null ids and sources come first and
are equal to each other.  Every row is a leaf, also a repeated one; equal ids
are ordered by hash.  A document to check is matched by id: with the leaf of
equal content if there is one, else with the first of this id.  Documents that
the tree doesn't know get nulls and are not verified.  An empty corpus has no
nodes and a null root.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import numbered, stored

ARITY = 3
# Number of the tree that joins the subroots; those of the sources count from 0.
TOP = -1

# Digests are 32 bytes, and ``children`` holds those of a node's children one after another.
NODES = "tree bigint, place bigint, width bigint, children binary, digest binary, level bigint"

CLIMB = """
WITH RECURSIVE climb(doc, step, tree, level, place, slot, siblings, digest) AS (
  SELECT doc, 0, up_tree, up_level, up_place, slot, X'', now FROM {leaves}
  UNION ALL
  SELECT c.doc, c.step + 1, n.up_tree, n.up_level, n.up_place, n.slot,
         concat(substring(n.children, 1, 32 * c.slot), substring(n.children, 32 * c.slot + 33)),
         unhex(sha2(CAST(lower(hex(concat(substring(n.children, 1, 32 * c.slot), c.digest,
                                          substring(n.children, 32 * c.slot + 33)))) AS BINARY), 256))
  FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.place = n.place
)
SELECT doc, step, siblings, CASE WHEN tree IS NULL THEN digest END AS digest FROM climb
"""


@dataclass
class MerkleTree:
    """``leaves`` (``id``, ``digest`` and the link to the parent), ``nodes``,
    ``subroots`` of the sources, and the ``root`` as hexadecimal text."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def digest_fields(*columns: str) -> Column:
    """SHA-256 of a row: each field as ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]).cast("binary"), 256))


def _linked(rows: DataFrame, sources: int) -> DataFrame:
    """Add the link to the parent: the next level, or from a subroot to the tree of subroots."""
    alone, top = F.col("width") == 1, F.col("tree") == TOP
    place = F.when(alone, F.col("tree")).otherwise(F.col("place"))
    last = alone & (top | F.lit(sources == 1))
    return rows.select("*", F.when(~last, F.when(alone, F.lit(TOP)).otherwise(F.col("tree"))).cast("bigint").alias("up_tree"),
                       F.when(alone, F.lit(1)).otherwise(F.col("level") + 1).cast("bigint").alias("up_level"),
                       F.floor(place / ARITY).alias("up_place"), (place % ARITY).cast("int").alias("slot"))


def _build_levels(leaves: DataFrame, widest: int, folder: str) -> DataFrame:
    """Write all levels above ``leaves`` (``tree``, ``place``, ``width``, ``digest``), and return each tree's top."""
    spark, level, tops = leaves.sparkSession, leaves, leaves.where("width = 1")
    number = 0
    while widest > 1:
        number, widest = number + 1, -(-widest // ARITY)
        family = F.array_sort(F.collect_list(F.struct("place", "digest")))
        joined = F.array_join(F.transform(family, lambda child: F.lower(F.hex(child["digest"]))), "")
        parents = (level.where("width > 1")
                        .groupBy("tree", F.floor(F.col("place") / ARITY).alias("parent"), F.ceil(F.col("width") / ARITY).alias("width"))
                        .agg(joined.alias("children"))
                        .select("tree", F.col("parent").alias("place"), "width", F.unhex("children").alias("children"),
                                F.unhex(F.sha2(F.col("children").cast("binary"), 256)).alias("digest")))
        parents.write.mode("append").parquet(f"{folder}/level={number}")
        level = spark.read.schema(NODES).parquet(folder).where(F.col("level") == number)
        level = level.join(leaves.select("tree").distinct(), "tree", "left_semi")
        tops = tops.unionByName(level.where("width = 1").select(*leaves.columns))
    return tops


def build_tree(docs: DataFrame, folder: str, fields: list[str], id_col: str = "doc_id", source_col: str = "source") -> MerkleTree:
    """Build the tree of ``docs`` and store its levels under ``folder``, a new
    folder on shared storage.  ``fields`` are the columns that a leaf covers."""
    spark = docs.sparkSession
    hashed = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                                digest_fields(*fields).alias("digest")), "leaves")
    sizes = hashed.groupBy("source").agg(F.count(F.lit(1)).alias("width"))
    trees = stored(numbered(sizes, [], ["source"], "tree"), "trees")
    sources, widest = trees.agg(F.count(F.lit(1)), F.max("width")).first()
    placed = numbered(hashed, ["source"], ["id", "digest"], "place")
    named = trees.withColumnRenamed("source", "_source")
    leaves = stored(placed.join(named, placed["source"].eqNullSafe(named["_source"]))
                          .select("id", "tree", "place", "width", "digest"), "placed_leaves")
    narrow = ["tree", "place", "width", "digest"]
    subroots = stored(_build_levels(leaves.select(*narrow), widest or 0, folder), "subroots")
    top = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                          F.lit(sources).cast("bigint").alias("width"), "digest")
    root = _build_levels(top, sources, folder).select(F.lower(F.hex("digest"))).first()
    nodes = spark.read.schema(NODES).parquet(folder) if max(widest or 0, sources) > 1 else spark.createDataFrame([], NODES)
    return MerkleTree(_linked(leaves.withColumn("level", F.lit(0)), sources), _linked(nodes, sources),
                      subroots.select("tree", F.lower(F.hex("digest")).alias("subroot")), root and root[0])


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """A recursive query ends by itself at the root; by default Spark stops it at a million rows."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def verify_documents(docs: DataFrame, tree: MerkleTree, fields: list[str], id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``leaf`` and ``subroot`` as stored,
    ``proof`` (the siblings' digests from leaf to root, one after another),
    ``folded_root`` (the root that the document's present content leads to) and
    ``verified``."""
    spark = docs.sparkSession
    now = stored(docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"),
                             digest_fields(*fields).alias("now")), "present")
    entry = F.struct("tree", "place", "digest", "up_tree", "up_level", "up_place", "slot")
    same = tree.leaves.groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(F.min(entry).alias("same"))
    first = tree.leaves.groupBy(F.col("id").alias("_first")).agg(F.min(entry).alias("first"))
    found = now.join(same, F.col("id").eqNullSafe(F.col("_id")) & (F.col("now") == F.col("_digest")), "left")
    found = found.join(first, F.col("id").eqNullSafe(F.col("_first"))).withColumn("leaf", F.coalesce("same", "first"))
    found = stored(found.select("doc", "now", "leaf.*"), "matched")
    with _unlimited_recursion(spark):
        steps = stored(spark.sql(CLIMB, leaves=found, nodes=tree.nodes), "climb")
    climbed = steps.groupBy("doc").agg(
        F.max("digest").alias("arrived"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "siblings"))),
                                 lambda s: F.hex(s["siblings"])), "").alias("siblings"))
    stored_as = found.select("doc", "tree", "digest").join(tree.subroots, "tree")
    return now.select("doc", F.col("id").alias("doc_id")).join(climbed.join(stored_as, "doc"), "doc", "left").select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), "subroot", F.unhex("siblings").alias("proof"),
        F.lower(F.hex("arrived")).alias("folded_root"),
        F.coalesce(F.lower(F.hex("arrived")) == F.lit(tree.root), F.lit(False)).alias("verified"))

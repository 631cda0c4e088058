"""Connected components of an undirected graph held as an edge DataFrame.

The job alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds whatever the graph's diameter.  Each step is one
group-by and one join on the node id; no node's neighbourhood is ever
collected into one row, so a hub node costs a partial aggregation, not a
task of its own.  The edge set is checkpointed to the shared folder after
every round, keeping lineage short and making a lost executor cost at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = (adj.groupBy("src").agg(F.min("dst").alias("m"))
              .withColumn("m", F.least("m", "src")))
    return (adj.join(low, "src")
               .where(F.col("dst") > F.col("src"))
               .select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    joined = oriented.join(low, "src")
    linked = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = low.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points to exactly one node that points nowhere.

    Edges always point to a smaller node, so such a forest is a fixpoint of
    both steps and each star's centre is the least node of its component.
    One aggregation over the edges' ends answers it.
    """
    ends = (edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
                 .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))))
    degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return degrees.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("in") == 1))).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the least node id of its component.

    ``edges`` has string or numeric columns ``src`` and ``dst``; ``nodes``
    (column ``node``) adds nodes without edges.  Returns ``node``,
    ``component``.
    """
    shared_dir(edges.sparkSession)
    current = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                           & (F.col("src") != F.col("dst")))
                    .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                    .distinct().checkpoint())
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    labelled = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = (current.select(F.col("dst").alias("node"))
                    .unionByName(current.select(F.col("src").alias("node")))
                    .distinct()
                    .join(labelled, "node", "left_anti")
                    .select("node", F.col("node").alias("component")))
    result = labelled.unionByName(roots)
    if nodes is not None:
        lonely = (nodes.select("node").distinct()
                       .join(result.select("node"), "node", "left_anti")
                       .select("node", F.col("node").alias("component")))
        result = result.unionByName(lonely)
    return result


def identity_groups(pairs: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Group ids linked through shared names, closed transitively.

    ``pairs`` holds (id, name) rows; a null name links nothing.  Returns one
    row per id: the id, ``group_id`` (least id of its component),
    ``group_ids`` and ``group_names`` (ids and names in the component).
    """
    ids = pairs.where(F.col(id_col).isNotNull()).select(F.concat(F.lit("i:"), F.col(id_col)).alias("node")).distinct()
    edges = (pairs.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
                  .select(F.concat(F.lit("i:"), F.col(id_col)).alias("src"),
                          F.concat(F.lit("n:"), F.col(name_col)).alias("dst"))
                  .distinct())
    labels = connected_components(edges, ids)
    sizes = (labels.groupBy("component")
                   .agg(F.count_if(F.startswith("node", F.lit("i:"))).alias("group_ids"),
                        F.count_if(F.startswith("node", F.lit("n:"))).alias("group_names")))
    # Ids sort before names ("i:" < "n:"), so a component's least node is its least id.
    return (labels.where(F.startswith("node", F.lit("i:")))
                  .join(sizes, "component")
                  .select(F.expr("substring(node, 3)").alias(id_col),
                          F.expr("substring(component, 3)").alias("group_id"),
                          F.col("group_ids").cast("bigint"), F.col("group_names").cast("bigint")))

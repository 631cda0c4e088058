"""Current version of landed rows.

Order lines are re-delivered: exact copies land in the same file and
corrections land in later files.  The current version of a line is the row
with the greatest ``loaded_at`` for its ``row_id``; rows equal in both are
identical copies, so the choice is unique.

The plan is a hash shuffle on ``row_id`` and a per-key top-1.  ``row_id`` is
a near-unique key, so the shuffle is balanced however skewed customers or
products are, and Spark runs a partial top-1 on the map side
(``WindowGroupLimit``) that drops same-file copies before they cross the
network.  Columns that a report does not use are pruned below the window, so
a report reads only ``row_id``, ``loaded_at`` and its own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import normalize_columns
from orderlake.session import shared_dir

# Repeated row ids that are sent to every executor, about 100 MB at most.
MOST_REPEATED = 4_000_000


def latest_by_key(df: DataFrame, keys: list[str], order_cols: list) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_cols``."""
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``row_id``: the latest delivery, values unchanged."""
    df = normalize_columns(order_lines)
    return latest_by_key(df, ["row_id"], [F.col("loaded_at").desc()])


def whole_current_lines(order_lines: DataFrame) -> DataFrame:
    """``current_lines`` for jobs that write every column.

    Few row ids land more than once.  A first job finds them from the ids
    alone; only their rows are then shuffled and sorted, and all others are
    passed on where they are read.  Where many ids repeat, every row is shuffled.
    """
    shared_dir(order_lines.sparkSession)
    df = normalize_columns(order_lines)
    repeated = df.groupBy("row_id").count().where("count > 1").select(F.xxhash64("row_id").alias("_repeated")).checkpoint()
    if repeated.count() > MOST_REPEATED:
        return current_lines(order_lines)
    same = F.xxhash64("row_id") == F.col("_repeated")  # an id that shares a hash is only sorted needlessly
    again = df.join(F.broadcast(repeated), same, "left_semi")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(
        latest_by_key(again, ["row_id"], [F.col("loaded_at").desc()]))

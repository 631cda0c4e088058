"""Enrichment joins: the return flag and catalog attributes on order lines.

Both are left joins that keep every order line and every matching record, so
a key repeated on the right multiplies the line, and a null key matches a
null key (``<=>``).  Adaptive execution broadcasts a right side whose size in
bytes allows it; otherwise the join shuffles, and skewed partitions (for
example the null-key one) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.catalog import JOIN_COLUMNS, catalog_for_join
from orderlake.session import shared_dir

# Characters of a table that is sent whole to every executor.
MOST_SENT = 100_000_000


def stored_and_small(records: DataFrame) -> tuple[DataFrame, bool]:
    """``records``, stored, and whether they are small enough for a broadcast join.

    Spark can't tell the size of parsed records before it has shuffled the
    lines that they are joined to, so they are measured first.
    """
    shared_dir(records.sparkSession)
    stored = records.checkpoint()
    size = stored.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return stored, size <= MOST_SENT


def sent_if_small(records: DataFrame) -> DataFrame:
    """``records``, stored, and marked for a broadcast join if they are small."""
    stored, small = stored_and_small(records)
    return F.broadcast(stored) if small else stored


def join_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``returned`` from the Returns sheet, matching ``order_id`` exactly.

    Skipped (lines returned unchanged) when either side lacks ``order_id``.
    """
    if "order_id" not in lines.columns or "order_id" not in returns.columns:
        return lines
    right = returns.select(F.col("order_id").alias("_r_order_id"), F.col("returned"))
    return (lines.join(right, lines["order_id"].eqNullSafe(right["_r_order_id"]), "left")
                 .drop("_r_order_id"))


def join_catalog(lines: DataFrame, catalog: DataFrame, *, suffixes: tuple[str, str] = ("", "_api")) -> DataFrame:
    """Add the catalog columns where ``product_name`` equals ``title`` exactly.

    ``catalog`` holds catalog items (``id``, ``title``, ``price``,
    ``description``, ``category``, ``image``, ``rating_rate``,
    ``rating_count``).  A catalog column whose name the lines already use gets
    the second suffix and the line's column the first, so with the default
    ``("", "_api")`` the line keeps ``category`` and the object's arrives as
    ``category_api``.  Skipped when either key is absent.
    """
    if "product_name" not in lines.columns or "title" not in catalog.columns:
        return lines
    left_suffix, right_suffix = suffixes
    clashing = {c for c in JOIN_COLUMNS if c in lines.columns and c != "title"}
    if left_suffix:
        lines = lines.select(*[F.col(c).alias(c + left_suffix) if c in clashing else F.col(c)
                               for c in lines.columns])
    right = catalog_for_join(catalog, clashing, right_suffix)
    return lines.join(right, lines["product_name"].eqNullSafe(right["title"]), "left")


def join_catalog_as_of(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines with the catalog values in force when they were ordered.

    ``history`` holds the versions of catalog products.  A version matches a
    line when its title is the line's product name (null equal to null) and the
    order date lies in its range, the end excluded.  Each matching version gives
    a row; a line without one appears once with nulls.
    """
    right = history.select("title", "id", "price", "rating_rate", "rating_count", "valid_from", "valid_to")
    in_force = ((lines["order_date"] >= right["valid_from"])
                & (right["valid_to"].isNull() | (lines["order_date"] < right["valid_to"])))
    return (lines.join(right, lines["product_name"].eqNullSafe(right["title"]) & in_force, "left")
                 .select("row_id", "order_date", "product_name", "sales", "id", "price", "rating_rate",
                         "rating_count", "valid_from"))


def returned_flag(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add boolean ``is_returned``: the line's non-null ``order_id`` has at
    least one return record with a non-null flag.  Each line counts once
    however many records match, so the returns are reduced to distinct ids
    before the join."""
    ids = (returns.where(F.col("order_id").isNotNull() & F.col("returned").isNotNull())
           .select(F.col("order_id").alias("_ret_id")).distinct()
           .withColumn("is_returned", F.lit(True)))
    return (lines.join(ids, lines["order_id"] == ids["_ret_id"], "left")
                 .drop("_ret_id")
                 .withColumn("is_returned", F.coalesce(F.col("is_returned"), F.lit(False))))

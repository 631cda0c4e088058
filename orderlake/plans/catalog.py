"""Catalog jobs: parsed items, rejected responses, the latest product
dimension, its type-2 history and a rating summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import sources
from orderlake.operators import catalog as cat
from orderlake.plans.common import default_database
from orderlake.session import ensure_database, qualified
from orderlake.sinks.tables import replace_key_groups, save_table, stored_table, table_exists


def catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product object of every usable landed response."""
    return cat.catalog_items(sources.catalog_payloads(spark, data_dir))


def rejected_catalog_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that failed or do not parse, with the reason."""
    return cat.rejected_payloads(sources.catalog_payloads(spark, data_dir))


def upsert_latest_catalog(items: DataFrame, database: str, table: str = "dim_api_product") -> DataFrame:
    """Upsert catalog items into the product dimension by id.

    The stored row of an id and the new fetches of it compete on
    (fetched_at, payload_id), so a response that lands after a newer fetch of
    the same product does not overwrite it; ``first_seen`` and ``last_seen``
    widen to cover both.  Only the buckets of the ids in ``items`` are
    rewritten.
    """
    spark = items.sparkSession
    name = qualified(database, table)
    fresh = cat.latest_catalog(items, keep_version=True)
    if table_exists(spark, database, table):
        stored = (spark.table(name).join(fresh.select("id"), "id", "left_semi")
                  .select(*fresh.columns))
        fresh = cat.combine_latest(stored.unionByName(fresh))
    replace_key_groups(fresh, table, ["id"], database)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*cat.LATEST_COLUMNS)


def latest_catalog(spark: SparkSession, data_dir: str, database: str | None = None,
                   write: bool = True) -> DataFrame:
    """Latest known version of every catalog product id, upserted into
    ``dim_api_product`` (the newest fetch wins, ties to the greater payload id)."""
    items = catalog_items(spark, data_dir)
    if not write:
        return cat.latest_catalog(items)
    return upsert_latest_catalog(items, database or default_database(data_dir))


def merge_catalog_history(new_items: DataFrame, all_items: DataFrame, database: str,
                          table: str = "catalog_history") -> DataFrame:
    """Merge new fetches into the type-2 history.

    Every product id with a new fetch gets its versions rebuilt from all its
    fetches (so the previous current version is closed where the values
    changed), and its rows in the table are replaced; other ids are not
    touched.
    """
    spark = new_items.sparkSession
    touched = new_items.where(F.col("id").isNotNull()).select("id").distinct()
    history = cat.catalog_history(all_items.join(touched, "id", "left_semi"))
    replace_key_groups(history, table, ["id"], database)
    name = qualified(database, table)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*history.columns)


def catalog_history(spark: SparkSession, data_dir: str, database: str | None = None,
                    write: bool = True) -> DataFrame:
    """Type-2 history of catalog products, one row per id and version, merged
    into ``catalog_history``."""
    items = catalog_items(spark, data_dir)
    if not write:
        return cat.catalog_history(items)
    return merge_catalog_history(items, items, database or default_database(data_dir))


def _is_late(batch: DataFrame, merged: DataFrame) -> bool:
    """Whether a response of ``batch`` was fetched before one of ``merged``."""
    fetch = F.struct("fetched_at", "payload_id")
    ends = batch.agg(F.min(fetch).alias("first")).crossJoin(merged.agg(F.max(fetch).alias("last")))  # one row each
    return bool(ends.select(F.col("first") < F.col("last")).first()[0])


def merge_fetches(payloads: DataFrame, database: str, by_day: bool = True,
                  table: str = "catalog_versions", buckets: int = 8) -> int:
    """Merge catalog responses not yet merged into the stored history ``table``.

    They are merged one day of ``fetched_at`` after the other, or all at once
    (for a first load of many days).  Each merge reads only its own fetches and
    the stored versions of their products.  If a response was fetched before one
    already merged, it may split a stored version, so the merge also reads the
    earlier fetches of its products.  A response counts as merged once
    its history is in place, so a stopped run is safe to repeat.  ``buckets``
    parts the table by product and must stay the same.  Returns the number of merges.
    """
    spark = payloads.sparkSession
    ensure_database(spark, database)
    done = f"{table}_payloads"
    pending = payloads.withColumn("_day", F.to_date("fetched_at") if by_day else F.lit(None).cast("date"))
    if table_exists(spark, database, done):
        pending = pending.join(spark.table(qualified(database, done)), "payload_id", "left_anti")
    days = [r[0] for r in pending.select("_day").distinct().orderBy("_day").collect()]  # one row per day
    for day in days:
        batch = pending.where(F.col("_day").eqNullSafe(F.lit(day))).drop("_day")
        items = cat.catalog_items(batch).where(F.col("id").isNotNull())
        stored = stored_table(spark, database, table)
        if stored is not None and table_exists(spark, database, done):
            merged = payloads.join(spark.table(qualified(database, done)), "payload_id", "left_semi")
            if _is_late(batch, merged):
                every = cat.catalog_items(merged.unionByName(batch))
                items = every.join(items.select("id").distinct(), "id", "left_semi")
        history = cat.catalog_history(items, keep_fetch=True) if stored is None else cat.extend_history(stored, items)
        replace_key_groups(history, table, ["id"], database, buckets=buckets)
        merged = batch.select("payload_id")
        if table_exists(spark, database, done):
            merged.checkpoint().write.insertInto(qualified(database, done))
        else:
            save_table(merged, done, database)
    return len(days)


def catalog_history_incremental(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Type-2 history of catalog products, extended by each new day of fetches."""
    db = database or default_database(data_dir)
    merge_fetches(sources.catalog_payloads(spark, data_dir), db)
    return spark.table(qualified(db, "catalog_versions")).select(
        "id", "valid_from", *cat.HISTORY_VALUES, "valid_to", "is_current")


def catalog_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the latest catalog: products, mean rating and the
    count-weighted rating."""
    latest = cat.latest_catalog(catalog_items(spark, data_dir))
    both = F.col("rating_rate").isNotNull() & F.col("rating_count").isNotNull()
    return (latest.where(F.col("category").isNotNull())
                  .groupBy("category")
                  .agg(F.count(F.lit(1)).alias("products"),
                       F.avg("rating_rate").alias("avg_rate"),
                       F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
                       F.sum(F.when(both, F.col("rating_rate") * F.col("rating_count"))).alias("_w"),
                       F.sum(F.when(both, F.col("rating_count"))).alias("_wn"))
                  .select("category", "products", "avg_rate", "rating_count",
                          F.try_divide(F.col("_w"), F.col("_wn").cast("double")).alias("weighted_rate")))

"""Product catalog: parsing landed HTTP responses, latest versions and history.

A landed response is usable when its status is 200 and its body is a JSON
array of objects.  Each usable response is parsed once with ``from_json``
(JVM-side, no Python) and exploded to one row per product object.  The
catalog grows with the number of products, not with orders, so every step
here is small next to the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions.columns import flatten_rating
from orderlake.operators.current import latest_by_key

ITEM_COLUMNS = ["id", "title", "price", "description", "category", "image", "rating_rate", "rating_count"]
PAYLOAD_COLUMNS = ["payload_id", "source_url", "fetched_at"]


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``objects`` (the parsed array, null when unusable) and ``reason``
    (``status``, ``parse`` or null for a usable response)."""
    body = F.btrim(F.col("body"), F.lit(" \t\r\n"))  # white space as JSON defines it
    parsed = F.from_json(body, T.ArrayType(schemas.CATALOG_OBJECT))
    looks_like_array = F.startswith(body, F.lit("[")) & F.endswith(body, F.lit("]"))
    parse_ok = F.coalesce(
        looks_like_array & parsed.isNotNull() & ~F.exists(parsed, lambda o: o.isNull()),
        F.lit(False))
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    return (payloads
            .withColumn("objects", F.when(status_ok & parse_ok, parsed))
            .withColumn("reason", F.when(~status_ok, F.lit("status"))
                                   .when(~parse_ok, F.lit("parse"))))


def explode_items(classified: DataFrame) -> DataFrame:
    """One row per product object of the usable rows of ``classify_payloads``."""
    items = (classified.where(F.col("reason").isNull())
             .select(*PAYLOAD_COLUMNS, F.explode("objects").alias("o"))
             .select(*PAYLOAD_COLUMNS, *[F.col("o")[f.name].alias(f.name)
                                         for f in schemas.CATALOG_OBJECT.fields]))
    return flatten_rating(items).select(*PAYLOAD_COLUMNS, *ITEM_COLUMNS)


def catalog_items(payloads: DataFrame) -> DataFrame:
    """One row per product object of every usable response.

    A response landed twice yields its objects twice, under its two
    ``payload_id`` values.
    """
    return explode_items(classify_payloads(payloads.select(*PAYLOAD_COLUMNS, "http_status", "body")))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that yield no items, with the reason: failed call or unparseable body."""
    classified = classify_payloads(payloads.select(*PAYLOAD_COLUMNS, "http_status", "body"))
    return (classified.where(F.col("reason").isNotNull())
            .select(*PAYLOAD_COLUMNS, "http_status", "reason"))


def current_catalog(payloads: DataFrame) -> DataFrame:
    """The catalog used for enrichment: per page URL, the objects of the
    latest usable response (greatest ``fetched_at``, then ``payload_id``).

    Each body is parsed once; the latest usable response per URL is chosen
    with a per-URL top-1 over the parsed responses before the explode.
    """
    classified = (classify_payloads(payloads.select(*PAYLOAD_COLUMNS, "http_status", "body"))
                  .where(F.col("reason").isNull()))
    latest = latest_by_key(classified, ["source_url"],
                           [F.col("fetched_at").desc(), F.col("payload_id").desc()])
    return explode_items(latest)


LATEST_COLUMNS = [*ITEM_COLUMNS, "first_seen", "last_seen"]


def latest_catalog(items: DataFrame, keep_version: bool = False) -> DataFrame:
    """One row per product id with the values of its latest fetch.

    Ties on ``fetched_at`` go to the greater ``payload_id``; ``first_seen`` and
    ``last_seen`` bound the fetches of the id.  One aggregation, partially
    combined on the map side.  With ``keep_version`` the winning
    ``last_payload_id`` is kept, so later upserts can compare versions.
    """
    version = F.struct("fetched_at", "payload_id")
    values = F.struct(*[F.col(c) for c in ITEM_COLUMNS if c != "id"], F.col("payload_id"))
    out = (items.where(F.col("id").isNotNull())
                .groupBy("id")
                .agg(F.max_by(values, version).alias("v"),
                     F.min("fetched_at").alias("first_seen"),
                     F.max("fetched_at").alias("last_seen"))
                .select("id", *[F.col("v")[c].alias(c) for c in ITEM_COLUMNS if c != "id"],
                        "first_seen", "last_seen", F.col("v")["payload_id"].alias("last_payload_id")))
    return out if keep_version else out.drop("last_payload_id")


def combine_latest(rows: DataFrame) -> DataFrame:
    """Merge several latest-version rows per id (stored and new) into one."""
    version = F.struct("last_seen", "last_payload_id")
    values = F.struct(*[F.col(c) for c in ITEM_COLUMNS if c != "id"], F.col("last_payload_id"))
    return (rows.groupBy("id")
                .agg(F.max_by(values, version).alias("v"),
                     F.min("first_seen").alias("first_seen"),
                     F.max("last_seen").alias("last_seen"))
                .select("id", *[F.col("v")[c].alias(c) for c in ITEM_COLUMNS if c != "id"],
                        "first_seen", "last_seen", F.col("v")["last_payload_id"].alias("last_payload_id")))


HISTORY_VALUES = ["title", "price", "rating_rate", "rating_count"]


def catalog_history(items: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """Type-2 history: one row per product id and run of equal values.

    Fetches of an id are ordered by ``fetched_at`` then ``payload_id``; a new
    version starts whenever (title, price, rating) differs from the previous
    fetch, null equal to null.  The window is per product id, whose fetches
    are bounded by the number of catalog downloads.  With ``keep_fetch`` the
    ``payload_id`` that started each version is kept, which ``extend_history`` needs.
    """
    ordered = Window.partitionBy("id").orderBy("fetched_at", "payload_id")
    values = F.struct(*HISTORY_VALUES)
    runs = (items.where(F.col("id").isNotNull())
            .select("id", "fetched_at", "payload_id", *HISTORY_VALUES)
            .withColumn("_prev", F.lag(values).over(ordered))
            .withColumn("_start", F.when(F.col("_prev").isNull()
                                         | ~F.col("_prev").eqNullSafe(values), 1).otherwise(0))
            .withColumn("_version", F.sum("_start").over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    versions = (runs.where(F.col("_start") == 1)
                .select("id", "_version", "payload_id", F.col("fetched_at").alias("valid_from"), *HISTORY_VALUES))
    by_id = Window.partitionBy("id").orderBy("_version")
    return (versions
            .withColumn("valid_to", F.lead("valid_from").over(by_id))
            .withColumn("is_current", F.lead("_version").over(by_id).isNull())
            .select("id", "valid_from", *HISTORY_VALUES, "valid_to", "is_current", *["payload_id"] * keep_fetch))


def extend_history(stored: DataFrame, items: DataFrame) -> DataFrame:
    """The versions of the products in ``items`` after these fetches.

    A stored version stands for all its fetches: only its start is needed to
    tell whether a later fetch changes anything.  Fetches already merged fall
    into their own versions and change nothing.  A fetch older than merged ones
    needs those in ``items`` too, as it may split the version they belong to.
    """
    starts = (stored.join(items.select("id").distinct(), "id", "left_semi")
                    .withColumnRenamed("valid_from", "fetched_at"))
    fetched = ["id", "fetched_at", "payload_id", *HISTORY_VALUES]
    return catalog_history(starts.select(*fetched).unionByName(items.select(*fetched)), keep_fetch=True)


JOIN_COLUMNS = ["id", "title", "price", "description", "category", "image", "rating_rate", "rating_count"]


def catalog_for_join(catalog: DataFrame, clashing: set[str] = frozenset(), suffix: str = "_api") -> DataFrame:
    """Catalog columns as they are attached to order lines; the names in
    ``clashing`` (those the lines already use) get ``suffix``."""
    return catalog.select(*[F.col(c).alias(c + suffix) if c in clashing else F.col(c)
                            for c in JOIN_COLUMNS])

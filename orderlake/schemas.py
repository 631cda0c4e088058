"""Schemas of the landed inputs and of the published fact."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("shipping_cost", T.DoubleType()),
    T.StructField("order_priority", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ORDER_RETURNS = T.StructType([
    T.StructField("returned", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("market", T.StringType()),
])

REGION_MANAGERS = T.StructType([
    T.StructField("Person", T.StringType()),
    T.StructField("Region", T.StringType()),
])

CATALOG_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One product object of a catalog response.  ``rating`` is read as text:
# it is normally an object but may be a bare number or null, and the
# flattening step parses it only when it is an object.
CATALOG_OBJECT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StringType()),
])

RATING = T.StructType([
    T.StructField("rate", T.DoubleType()),
    T.StructField("count", T.LongType()),
])

# Catalog columns as they appear on the fact; the object's category is
# renamed so the order line's own category survives the join.
CATALOG_FACT_COLUMNS = [
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("price", T.DoubleType()),
    ("description", T.StringType()),
    ("category_api", T.StringType()),
    ("image", T.StringType()),
    ("rating_rate", T.DoubleType()),
    ("rating_count", T.LongType()),
]

FACT_ORDERS = T.StructType(
    list(ORDER_LINES.fields)
    + [T.StructField("lead_time_days", T.LongType()), T.StructField("returned", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in CATALOG_FACT_COLUMNS]
)

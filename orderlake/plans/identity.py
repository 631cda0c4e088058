"""Identity resolution: customer ids and product ids that refer to one buyer
or one product, found as connected components of an id-name graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import normal_text
from orderlake.operators.graph import identity_groups
from orderlake.plans.common import current


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through a shared normalized name (NFC, trimmed,
    white space collapsed, lower case), closed transitively.  Pairs are made
    distinct before the Python normalization runs."""
    pairs = (current(spark, data_dir).select("customer_id", "customer_name").distinct()
             .withColumn("name", normal_text(F.col("customer_name"))))
    return identity_groups(pairs, "customer_id", "name")


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids and names that refer to each other (exact text)."""
    pairs = current(spark, data_dir).select("product_id", "product_name").distinct()
    return identity_groups(pairs, "product_id", "product_name")

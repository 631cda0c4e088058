"""Data-quality jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import sources
from orderlake.operators import quality
from orderlake.operators.similar_names import similar_texts
from orderlake.plans.common import catalog, current


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the known defects of orders, returns and catalog, one row per check."""
    landed = sources.order_lines(spark, data_dir)
    return quality.data_quality_report(landed, current(spark, data_dir),
                                       sources.order_returns(spark, data_dir),
                                       sources.catalog_payloads(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, copies, re-deliveries, order-date range, late rows."""
    return quality.load_audit(sources.order_lines(spark, data_dir), 7)


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that match no landed order line."""
    return quality.orphan_returns(sources.order_returns(spark, data_dir),
                                  sources.order_lines(spark, data_dir))


def unmatched_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold product names that find no catalog title."""
    return quality.unmatched_catalog_products(current(spark, data_dir), catalog(spark, data_dir))


def catalog_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact against normalized title matches per sold product name."""
    return quality.catalog_match_normalized(current(spark, data_dir), catalog(spark, data_dir))


def catalog_near_matches(spark: SparkSession, data_dir: str, percent: int = 60) -> DataFrame:
    """Sold product names and catalog titles that share at least 60% of their words."""
    return similar_texts(current(spark, data_dir), "product_name", catalog(spark, data_dir), "title", percent)


def reconcile_fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month, the revenue that repeated return records and catalog titles add to the fact."""
    return quality.joined_revenue(current(spark, data_dir), sources.order_returns(spark, data_dir), catalog(spark, data_dir))

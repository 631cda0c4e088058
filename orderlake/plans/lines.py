"""Line-level views and single measures over the current order lines:
period keys, size buckets, the dashboard filters and each headline KPI on
its own, for callers that need one piece rather than the whole panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import sources
from orderlake.functions.columns import (
    day_of,
    mean_of,
    money_sum,
    month_start,
    normalize_columns,
    order_size_bucket,
    year_of,
)
from orderlake.operators import metrics
from orderlake.plans.common import current
from orderlake.plans.reports import FILTER_CATEGORIES, FILTER_END, FILTER_SEGMENTS, FILTER_START


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current lines (lines, not distinct orders)."""
    return current(spark, data_dir).agg(F.count(F.lit(1)).alias("total_orders"))


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of non-null sales, 0 when there is none."""
    return current(spark, data_dir).agg(money_sum("sales").alias("total_revenue"))


def kpi_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of non-null sales per line; null when there is none."""
    return current(spark, data_dir).agg(mean_of("sales").alias("avg_order_value"))


def kpi_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null customer names, compared exactly."""
    return current(spark, data_dir).agg(F.count_distinct("customer_name").alias("unique_customers"))


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month start, day and year of each current line's order date."""
    return current(spark, data_dir).select(
        "row_id", month_start().alias("month"), day_of().alias("day"), year_of().alias("year"))


def order_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line's size bucket: Small (0, 200], Mid (200, 800], High above 800."""
    return current(spark, data_dir).select("row_id", "sales", order_size_bucket().alias("bucket"))


def filter_date_range(spark: SparkSession, data_dir: str, start=FILTER_START, end=FILTER_END) -> DataFrame:
    """Current lines with ``start <= order_date <= end``, both at midnight."""
    return metrics.filter_orders(current(spark, data_dir), start, end).select("row_id", "order_date")


def filter_category_segment(spark: SparkSession, data_dir: str, start=FILTER_START, end=FILTER_END,
                            categories=FILTER_CATEGORIES, segments=FILTER_SEGMENTS) -> DataFrame:
    """Current lines kept by the date range, category list and segment list together."""
    kept = metrics.filter_orders(current(spark, data_dir), start, end, categories, segments)
    return kept.select("row_id", "order_date", "category", "segment")


def people_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The People sheet with normalized column names (``person``, ``region``)."""
    return normalize_columns(sources.region_managers(spark, data_dir))

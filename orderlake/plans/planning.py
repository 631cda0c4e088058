"""Reports for planning and audit: backlog, product classes, a precomputed
cube, prices as of the order, and how lines and revenue changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import sources
from orderlake.operators import catalog as cat
from orderlake.operators import deliveries, metrics, natural_breaks, stock, waiting_times
from orderlake.operators.enrich import join_catalog_as_of
from orderlake.plans.common import current


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and units ordered but not yet shipped, for every calendar day."""
    return stock.order_backlog(current(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in class A up to 80% of revenue, B up to 95%, and C beyond."""
    return stock.product_classes(current(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs for every combination of month, category and segment."""
    return metrics.kpi_cube(current(spark, data_dir))


def order_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with the catalog price and rating in force when they were ordered."""
    history = cat.catalog_history(cat.catalog_items(sources.catalog_payloads(spark, data_dir)))
    return join_catalog_as_of(current(spark, data_dir), history)


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of every line: new, corrected (and in which columns) or repeated."""
    return deliveries.line_changes(sources.order_lines(spark, data_dir))


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as known at the start of every later month."""
    return deliveries.revenue_as_reported(sources.order_lines(spark, data_dir))


def lead_time_with_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile lead time per segment, unshipped lines counted as waiting."""
    return waiting_times.lead_time_quantiles(current(spark, data_dir))


def order_size_natural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small, Mid and High with edges that follow the line amounts."""
    return natural_breaks.order_size_breaks(current(spark, data_dir))

"""Dashboard reports over the current order lines.

Each function takes a session and the folder of landed tables and returns a
DataFrame; nothing is collected.  All of them start from the current version
of every order line (see ``orderlake.operators.current``), and Catalyst
prunes the scan to the columns the report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import sources
from orderlake.functions.columns import format_count, format_currency, lead_time_days
from orderlake.operators import metrics
from orderlake.plans.common import current

# Dashboard filter used by the filtered KPI report.
FILTER_START = "2021-01-01"
FILTER_END = "2022-12-31"
FILTER_CATEGORIES = ["Furnishings", "Kitchen"]
FILTER_SEGMENTS = ["Corporate"]


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date: the default range of every date filter."""
    return metrics.date_bounds(current(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, revenue, average line value and distinct customer names."""
    return metrics.kpis(current(spark, data_dir))


def filtered_kpis(spark: SparkSession, data_dir: str, start=FILTER_START, end=FILTER_END,
                  categories=FILTER_CATEGORIES, segments=FILTER_SEGMENTS) -> DataFrame:
    """Headline KPIs under the dashboard's date, category and segment filters."""
    lines = metrics.filter_orders(current(spark, data_dir), start, end, categories, segments)
    return metrics.kpis(lines)


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, average line value and line count per calendar month."""
    return metrics.sales_trend(current(spark, data_dir), "month")


def trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, average line value and line count per calendar day."""
    return metrics.sales_trend(current(spark, data_dir), "day")


def trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, average line value and line count per calendar year."""
    return metrics.sales_trend(current(spark, data_dir), "year")


def trend_by_metric(spark: SparkSession, data_dir: str, grain: str = "Daily",
                    metric: str = "Average Order Value") -> DataFrame:
    """One trend series picked by grain and metric (``date``, ``value``)."""
    return metrics.trend_series(current(spark, data_dir), grain, metric)


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an order id per size bucket (Small, Mid, High), empty buckets as 0."""
    return metrics.order_size_distribution(current(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven states with the most revenue."""
    return metrics.top_states(current(spark, data_dir), k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven customer names with the most order lines."""
    return metrics.top_customers(current(spark, data_dir), k)


def revenue_share_top_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each of the five leading states' share of those five states' revenue."""
    return metrics.revenue_share_top_states(current(spark, data_dir), k)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs as the dashboard cards print them: counts as digits, money
    as ``$1,234,568``."""
    k = kpi_summary(spark, data_dir)
    cards = F.array(
        F.struct(F.lit("Orders").alias("card"), format_count("total_orders").alias("value")),
        F.struct(F.lit("Revenue").alias("card"), format_currency("total_revenue").alias("value")),
        F.struct(F.lit("Avg Order").alias("card"), format_currency("avg_order_value").alias("value")),
        F.struct(F.lit("Customers").alias("card"), format_count("unique_customers").alias("value")),
    )
    return k.select(F.inline(cards))


def top_segments(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Segments by revenue with their line and distinct-customer counts."""
    return metrics.top_segments(current(spark, data_dir), k)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and revenue share per sub-category, category and in total."""
    return metrics.category_distribution(current(spark, data_dir))


def order_efficiency(spark: SparkSession, data_dir: str, by: str = "segment") -> DataFrame:
    """Lead-time mean, minimum and maximum and the returned share per segment."""
    return metrics.order_efficiency(current(spark, data_dir),
                                    sources.order_returns(spark, data_dir), by)


def lead_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line's lead time in whole days, rounded down."""
    return current(spark, data_dir).select(
        "row_id", "order_date", "ship_date", lead_time_days().alias("lead_time_days"))

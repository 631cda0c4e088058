"""Analytical reports over the current order lines, the returns and the
People sheet.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import sources
from orderlake.operators import analytics
from orderlake.operators.current import current_lines
from orderlake.operators.history import customer_history as history_of
from orderlake.plans.common import current, default_database
from orderlake.plans.incremental import pending_files
from orderlake.session import ensure_database, qualified, shared_dir
from orderlake.sinks.tables import replace_key_groups, save_table, table_exists


def customer_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three customers by revenue within each state, ties included."""
    return analytics.customer_rank_in_state(current(spark, data_dir), 3)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue, with line and unit counts."""
    return analytics.top_products_by_revenue(current(spark, data_dir), 10)


def profit_margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and profit over revenue per category and sub-category."""
    return analytics.profit_margin_by_subcategory(current(spark, data_dir))


def ship_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead times, shipping cost and lines shipped before ordered, per ship mode and priority."""
    return analytics.ship_mode_performance(current(spark, data_dir))


def returns_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines returned and the revenue they carry, per category and sub-category."""
    return analytics.returns_rate_by_category(current(spark, data_dir),
                                              sources.order_returns(spark, data_dir))


def market_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per market, one column per year 2019 to 2024."""
    return analytics.market_year_pivot(current(spark, data_dir))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose revenue is more than three standard deviations from the previous four weeks."""
    return analytics.revenue_anomaly_days(current(spark, data_dir))


def trailing_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every calendar day with its trailing seven-day total."""
    return analytics.trailing_revenue(current(spark, data_dir), 7)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with running total and month-over-month growth."""
    return analytics.monthly_revenue_growth(current(spark, data_dir))


def yoy_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and year with growth over the category's previous year."""
    return analytics.yoy_category_growth(current(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id: lines, units, revenue, profit and whether it was returned."""
    return analytics.order_summary(current(spark, data_dir), sources.order_returns(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer id, as of 2025-01-01."""
    return analytics.customer_rfm(current(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month and how many buy again in each later month."""
    return analytics.cohort_retention(current(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat customer: order days, mean and longest gap between them."""
    return analytics.repeat_purchase_interval(current(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines that landed more than 30 days after their order date."""
    return analytics.late_arrivals(current(spark, data_dir), 30)


def region_manager_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per sales region with the region's managers."""
    return analytics.region_manager_sales(current(spark, data_dir),
                                          sources.region_managers(spark, data_dir))


def merge_customer_history(new_lines: DataFrame, landed: DataFrame, database: str,
                           table: str = "customer_history") -> DataFrame:
    """Merge newly landed lines into the customer history.

    Every customer that a new line has, or had in an earlier delivery, gets its
    versions rebuilt from all its current lines, and its rows in the table are
    replaced; a customer left without lines disappears.  Others are not touched.
    """
    spark = new_lines.sparkSession
    touched = (landed.join(new_lines.select("row_id").distinct(), "row_id", "left_semi")
                     .where(F.col("customer_id").isNotNull()).select("customer_id").distinct())
    history = history_of(current_lines(landed).join(touched, "customer_id", "left_semi"))
    replace_key_groups(history, table, ["customer_id"], database, replaced=touched)
    return spark.table(qualified(database, table)).select(*history.columns)


def customer_history(spark: SparkSession, data_dir: str, database: str | None = None,
                     write: bool = True) -> DataFrame:
    """Type-2 history of customer name, segment and delivery place per
    customer id, merged into ``customer_history``.  Files merged before are
    not merged again."""
    landed = sources.order_lines(spark, data_dir)
    if not write:
        return history_of(current_lines(landed))
    db, table, done = database or default_database(data_dir), "customer_history", "customer_history_files"
    ensure_database(spark, db)
    shared_dir(spark)
    merged = spark.table(qualified(db, done)) if table_exists(spark, db, done) else None
    files = pending_files(landed, merged).select("source_file").checkpoint()
    if merged is None:
        history = history_of(current_lines(landed))
        replace_key_groups(history, table, ["customer_id"], db, replaced=landed.select("customer_id").distinct())
        save_table(files, done, db)
    elif not files.isEmpty():
        merge_customer_history(landed.join(files, "source_file", "left_semi"), landed, db, table)
        files.write.insertInto(qualified(db, done))
    return spark.table(qualified(db, table)).drop("key_bucket")

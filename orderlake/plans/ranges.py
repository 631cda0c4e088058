"""Reports answered from stored, combinable results instead of the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import day_ranges, frequent_customers, month_ranges
from orderlake.plans.common import current, default_database
from orderlake.session import qualified
from orderlake.sinks.tables import overwrite_table


def _kept(df: DataFrame, table: str, database: str) -> DataFrame:
    overwrite_table(df, table, database)
    return df.sparkSession.table(qualified(database, table))


def store_monthly_results(spark: SparkSession, data_dir: str, database: str | None = None) -> month_ranges.MonthlyResults:
    """Publish ``customer_numbers``, ``monthly_sums`` and ``monthly_customers``."""
    db = database or default_database(data_dir)
    lines = current(spark, data_dir)
    numbers = _kept(month_ranges.number_customers(lines), "customer_numbers", db)
    results = month_ranges.monthly_results(lines, numbers)
    return month_ranges.MonthlyResults(_kept(results.sums, "monthly_sums", db),
                                       _kept(results.customers, "monthly_customers", db))


def kpis_any_month_range(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The dashboard's KPIs for every range of months, in total and by category."""
    return month_ranges.every_month_range(store_monthly_results(spark, data_dir, database))


def customer_share_while_active(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Each customer's part in all revenue between its own first and last order day,
    from the published ``day_block_totals``."""
    lines = current(spark, data_dir)
    totals = _kept(day_ranges.block_totals(lines), "day_block_totals", database or default_database(data_dir))
    return day_ranges.share_while_active(lines, totals)


def top_customers_any_range(spark: SparkSession, data_dir: str, database: str | None = None, k: int = 7) -> DataFrame:
    """The most frequent customers of every range of months, from the published
    ``frequent_customers``."""
    summaries = _kept(frequent_customers.summarize_months(current(spark, data_dir), k), "frequent_customers",
                      database or default_database(data_dir))
    return frequent_customers.top_of_every_range(summaries, k)

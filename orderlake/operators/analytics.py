"""Sales analytics beyond the dashboard: rankings per group, margins, shipping,
returns, pivots, customer behaviour and calendar series.

Group-bys are combined partially on the map side.  Windows are only placed
over inputs whose size is bounded independently of the number of lines:
per-customer windows run over distinct order days (bounded by the calendar),
and calendar series run over days or months of the data's span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    day_of,
    elapsed_days,
    lead_time_days,
    money_sum,
    month_start,
    year_of,
)
from orderlake.operators.enrich import returned_flag


def customer_rank_in_state(df: DataFrame, k: int = 3) -> DataFrame:
    """Customers by revenue within each state, keeping ranks up to ``k``
    (ties share a rank, so a state may list more than ``k``).

    The rank filter lets Spark run a partial top-k per state before the
    shuffle (``WindowGroupLimit``), so a state with many customers sends only
    its leaders across the network.
    """
    totals = (df.where(F.col("state").isNotNull() & F.col("customer_id").isNotNull())
                .groupBy("state", "customer_id")
                .agg(money_sum("sales").alias("revenue")))
    w = Window.partitionBy("state").orderBy(F.col("revenue").desc())
    return (totals.withColumn("rank", F.rank().over(w).cast("bigint"))
                  .where(F.col("rank") <= k))


def top_products_by_revenue(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue, with line and unit counts."""
    return (df.where(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(money_sum("sales").alias("revenue"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("quantity").cast("bigint").alias("units"))
              .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
              .limit(k))


def profit_margin_by_subcategory(df: DataFrame) -> DataFrame:
    """Revenue, profit and margin per (category, sub_category)."""
    return (df.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
              .groupBy("category", "sub_category")
              .agg(money_sum("sales").alias("revenue"), money_sum("profit").alias("profit"))
              .withColumn("margin", F.try_divide(F.col("profit"), F.col("revenue"))))


def ship_mode_performance(df: DataFrame) -> DataFrame:
    """Lead-time and shipping-cost measures per (ship_mode, order_priority)."""
    lt = lead_time_days()
    return (df.where(F.col("ship_mode").isNotNull() & F.col("order_priority").isNotNull())
              .select("ship_mode", "order_priority", "shipping_cost", lt.alias("lt"))
              .groupBy("ship_mode", "order_priority")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.avg("lt").alias("avg_lead_time"),
                   F.max("lt").alias("max_lead_time"),
                   F.count_if(F.col("lt") < 0).alias("negative_lead_lines"),
                   F.avg("shipping_cost").alias("avg_shipping_cost")))


def returns_rate_by_category(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned lines, their share and revenue per (category, sub_category)."""
    lines = (df.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
               .select("category", "sub_category", "order_id", "sales"))
    flagged = returned_flag(lines, returns)
    return (flagged.groupBy("category", "sub_category")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if("is_returned").alias("returned_lines"),
                        money_sum(F.when(F.col("is_returned"), F.col("sales"))).alias("returned_revenue"))
                   .select("category", "sub_category", "lines", "returned_lines",
                           F.try_divide(F.col("returned_lines"), F.col("lines")).alias("return_rate"),
                           "returned_revenue"))


def market_year_pivot(df: DataFrame, years=range(2019, 2025)) -> DataFrame:
    """Revenue per market with one column per year; conditional sums in a
    single aggregation, so no pass is spent discovering the pivot values."""
    year = F.year("order_date")
    return (df.where(F.col("market").isNotNull())
              .groupBy("market")
              .agg(*[money_sum(F.when(year == y, F.col("sales"))).alias(f"revenue_{y}") for y in years]))


def daily_revenue_calendar(df: DataFrame) -> DataFrame:
    """Revenue per calendar day from the first to the last order date, 0 for
    days without lines.

    The gaps are filled from the daily aggregate itself: each day with lines
    emits itself and the empty days up to the next day with lines.  The
    ordered window runs over days, which the data's span bounds, and the
    lines are scanned once.
    """
    daily = (df.where(F.col("order_date").isNotNull())
               .groupBy(day_of().alias("_day")).agg(money_sum("sales").alias("_revenue")))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_day"))
    return (daily.withColumn("_next", F.lead("_day").over(Window.orderBy("_day")))
                 .select("_day", "_revenue", F.explode(F.sequence(F.col("_day"), last)).alias("day"))
                 .select("day", F.when(F.col("day") == F.col("_day"), F.col("_revenue"))
                              .otherwise(F.lit(0.0)).alias("revenue")))


def revenue_anomaly_days(df: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` population standard
    deviations from the mean of the ``lookback`` preceding days."""
    series = daily_revenue_calendar(df)
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    stats = (series.withColumn("_n", F.count(F.lit(1)).over(w))
                   .withColumn("baseline_mean", F.avg("revenue").over(w))
                   .withColumn("baseline_std", F.stddev_pop("revenue").over(w)))
    return (stats.where((F.col("_n") == lookback) & (F.col("baseline_std") > 0))
                 .withColumn("z", (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std"))
                 .where(F.abs("z") > threshold)
                 .select("day", "revenue", "baseline_mean", "baseline_std", "z"))


def trailing_revenue(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue over every calendar day with a trailing ``days``-day total."""
    series = daily_revenue_calendar(df)
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return series.withColumn(f"trailing_{days}d_revenue", F.sum("revenue").over(w))


def monthly_revenue_growth(df: DataFrame) -> DataFrame:
    """Monthly revenue, running total, previous month and growth; the window sees months only."""
    monthly = (df.where(F.col("order_date").isNotNull())
                 .groupBy(month_start().alias("month"))
                 .agg(money_sum("sales").alias("revenue")))
    ordered = Window.orderBy("month")
    prev_month = F.lag("month").over(ordered)
    prev_rev = F.lag("revenue").over(ordered)
    return (monthly
            .withColumn("cumulative_revenue",
                        F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("prev_revenue",
                        F.when(prev_month == F.add_months("month", -1), prev_rev))
            .withColumn("mom_growth",
                        F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))))


def yoy_category_growth(df: DataFrame) -> DataFrame:
    """Revenue per (category, year) joined to the previous year's on an equi-join."""
    yearly = (df.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
                .groupBy("category", year_of().alias("year"))
                .agg(money_sum("sales").alias("revenue")))
    prev = yearly.select("category", (F.col("year") + 1).alias("year"),
                         F.col("revenue").alias("prev_revenue"))
    return (yearly.join(prev, ["category", "year"], "left")
                  .withColumn("yoy_growth",
                              F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))))


def order_summary(df: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per order id: its lines, units, revenue, profit and return flag."""
    orders = (df.where(F.col("order_id").isNotNull())
                .groupBy("order_id")
                .agg(F.min("order_date").alias("order_date"),
                     F.min("customer_id").alias("customer_id"),
                     F.count(F.lit(1)).alias("lines"),
                     F.sum("quantity").cast("bigint").alias("quantity"),
                     money_sum("sales").alias("revenue"),
                     money_sum("profit").alias("profit")))
    flagged = returned_flag(orders, returns).withColumnRenamed("is_returned", "returned")
    return flagged.select("order_id", "order_date", "customer_id", "lines", "quantity",
                          "revenue", "profit", "returned")


def customer_rfm(df: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency (days to ``as_of``), frequency (distinct orders) and monetary
    value (revenue) per customer id."""
    return (df.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order_date"),
                   F.count_distinct("order_id").alias("frequency"),
                   money_sum("sales").alias("monetary"))
              .withColumn("recency_days",
                          F.datediff(F.lit(as_of), F.to_date("last_order_date")).cast("bigint"))
              .select("customer_id", "last_order_date", "recency_days", "frequency", "monetary"))


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(df: DataFrame) -> DataFrame:
    """Customers by month of first order and their activity in later months.

    Lines are first reduced to distinct (customer, month) pairs, at most one
    per month of the span per customer, so a heavy customer weighs no more
    than any other in the joins that follow.
    """
    active = (df.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                .select("customer_id", month_start().alias("month"))
                .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(first, "customer_id")
                      .groupBy("cohort_month",
                               (_month_index("month") - _month_index("cohort_month"))
                               .cast("bigint").alias("months_since"))
                      .agg(F.count(F.lit(1)).alias("active")))
    return (activity.join(sizes, "cohort_month")
                    .select("cohort_month", "months_since", "cohort_size", "active",
                            F.try_divide(F.col("active"), F.col("cohort_size")).alias("retention")))


def repeat_purchase_interval(df: DataFrame) -> DataFrame:
    """Per customer with two or more order days: number of days, mean and
    longest gap between consecutive order days.  The window runs over
    distinct (customer, day) pairs, bounded by the calendar per customer."""
    days = (df.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", day_of().alias("day")).distinct())
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (gaps.groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("order_days"),
                     F.min("day").alias("_first"), F.max("day").alias("_last"),
                     F.max("gap").cast("bigint").alias("max_gap_days"))
                .where(F.col("order_days") >= 2)
                .select("customer_id", "order_days",
                        (F.datediff("_last", "_first") / (F.col("order_days") - 1)).alias("mean_gap_days"),
                        "max_gap_days"))


def late_arrivals(df: DataFrame, days: int = 30) -> DataFrame:
    """Lines that landed more than ``days`` x 24 hours after their order date."""
    late_micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("loaded_at"))
    return (df.where(F.col("order_date").isNotNull()
                     & (late_micros > F.lit(days * 86_400_000_000)))
              .select("row_id", "order_id", "order_date", "loaded_at",
                      elapsed_days("order_date", "loaded_at").alias("days_late")))


def region_manager_sales(df: DataFrame, managers: DataFrame) -> DataFrame:
    """Revenue and lines per region with the region's managers from the
    People sheet (trimmed, distinct, sorted, joined with ``, ``)."""
    from orderlake.functions.columns import normalize_columns

    people = normalize_columns(managers)
    person = F.regexp_replace(F.col("person"), r"^\s+|\s+$", "")
    names = (people.where(F.col("person").isNotNull() & F.col("region").isNotNull())
                   .groupBy(F.col("region").alias("_mregion"))
                   .agg(F.array_join(F.array_sort(F.collect_set(person)), ", ").alias("managers")))
    sales = (df.where(F.col("region").isNotNull())
               .groupBy("region")
               .agg(F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("revenue")))
    return (sales.join(names, sales["region"] == names["_mregion"], "left")
                 .select("region", "lines", "revenue", "managers"))

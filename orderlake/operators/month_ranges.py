"""Dashboard KPIs for any range of months, from monthly results that add up.

Sums of months add up; distinct customers don't, because a customer may buy in
several months.  So customer names are numbered once, and each month, category
and segment keeps a bitmap of the numbers that bought.  The customers of a
selection are the set bits of its bitmaps joined by ``or``: exact, and without
reading an order line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import month_start

KEYS = ["month", "category", "segment"]


@dataclass
class MonthlyResults:
    """``sums``: lines, sales and priced lines of each month, category and
    segment.  ``customers``: their bitmaps, each over 32,768 customer numbers
    (``bucket`` says which)."""

    sums: DataFrame
    customers: DataFrame


def number_customers(lines: DataFrame) -> DataFrame:
    """Each customer name with a number.  Write the result before use: another
    run may deal the numbers otherwise."""
    names = lines.select("customer_name").where(F.col("customer_name").isNotNull()).distinct()
    return names.withColumn("customer_no", F.monotonically_increasing_id())


def monthly_results(lines: DataFrame, numbers: DataFrame) -> MonthlyResults:
    """Monthly results of order lines with a date."""
    dated = lines.where(F.col("order_date").isNotNull()).select(
        month_start("order_date").alias("month"), "category", "segment", "customer_name",
        F.col("sales").cast("decimal(38,6)").alias("sales"))
    sums = dated.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
                                    F.count("sales").alias("priced"))
    buyers = dated.select(*KEYS, "customer_name").distinct().join(numbers, "customer_name")
    customers = (buyers.groupBy(*KEYS, F.bitmap_bucket_number("customer_no").alias("bucket"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_no")).alias("bitmap")))
    return MonthlyResults(sums, customers)


def _kpi_columns() -> list[F.Column]:
    return [F.col("lines").alias("total_orders"),
            F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("total_revenue"),
            F.try_divide(F.col("sales").cast("double"), F.col("priced")).alias("avg_order_value"),
            F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers")]


def selection_kpis(results: MonthlyResults, first_month=None, last_month=None, categories=None,
                   segments=None) -> DataFrame:
    """The four KPIs of one selection: months from first to last, both
    included, and lists of categories and segments; None keeps all."""
    kept = F.lit(True)
    if first_month is not None:
        kept &= F.col("month") >= F.lit(first_month)
    if last_month is not None:
        kept &= F.col("month") <= F.lit(last_month)
    for column, values in (("category", categories), ("segment", segments)):
        if values is not None:
            kept &= F.col(column).isin(list(values))
    sums = results.sums.where(kept).agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
                                        F.sum("sales").alias("sales"), F.sum("priced").alias("priced"))
    found = (results.customers.where(kept).groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
                    .agg(F.sum("n").alias("unique_customers")))
    return sums.crossJoin(found).select(*_kpi_columns())  # one row each


def every_month_range(results: MonthlyResults) -> DataFrame:
    """The four KPIs of every range of months, over all lines and for each category.

    For each first month, sums and bitmaps run on month by month, so a range
    costs one more step than the range that ends a month earlier.
    """
    bounds = results.sums.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    months = bounds.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    ranges = months.select(F.col("month").alias("first_month")).join(
        months.select(F.col("month").alias("last_month")), F.col("first_month") <= F.col("last_month"))

    def level(df: DataFrame, category: F.Column, name: str) -> DataFrame:
        return df.withColumns({"category": category, "level": F.lit(name)})

    def running(df: DataFrame, keys: list[str], totals: dict[str, F.Column]) -> DataFrame:
        """Totals of each key from each first month on; months without rows repeat the last totals."""
        grid = df.select(*keys).distinct().crossJoin(ranges)  # keys by months of the calendar
        left = df.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("month").alias("_month"),
                         *[c for c in df.columns if c not in (*keys, "month")])
        same = F.col("last_month") == F.col("_month")
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        so_far = Window.partitionBy(*keys, "first_month").orderBy("last_month") \
                       .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return grid.join(left, same, "left").select(*keys, "first_month", "last_month",
                                                    *[t.over(so_far).alias(n) for n, t in totals.items()])

    no_category = F.lit(None).cast("string")
    both = level(results.sums, no_category, "all").unionByName(level(results.sums, F.col("category"), "category"))
    sums = both.groupBy("level", "category", "month").agg(*[F.sum(c).alias(c) for c in ("lines", "sales", "priced")])
    sums = running(sums, ["level", "category"], {c: F.sum(c) for c in ("lines", "sales", "priced")})
    both = level(results.customers, no_category, "all").unionByName(level(results.customers, F.col("category"), "category"))
    joined = both.groupBy("level", "category", "month", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    joined = running(joined, ["level", "category", "bucket"], {"bitmap": F.bitmap_or_agg("bitmap")})
    found = (joined.groupBy("level", "category", "first_month", "last_month")
                   .agg(F.sum(F.bitmap_count("bitmap")).alias("unique_customers")))
    keys = ["level", "category", "first_month", "last_month"]
    found = found.select(*[F.col(k).alias(f"_{k}") for k in keys], "unique_customers")
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (sums.where("lines > 0").join(found, same, "left")
                .select("level", "first_month", "last_month", "category", *_kpi_columns()))

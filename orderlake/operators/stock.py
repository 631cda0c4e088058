"""Reports for shipping and stock control: the backlog and product classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import day_of, money_sum
from orderlake.session import shared_dir

# Parts of all revenue that the better-ranked products of an A and of a B product stay below.
A_PART, B_PART = 0.80, 0.95


def order_backlog(lines: DataFrame) -> DataFrame:
    """Lines ordered, shipped and still open for every calendar day.

    Lines without both dates, or shipped on a day before they were ordered, are
    left out.  Lines are first summed per day, so the running totals see
    calendar days only; days without activity repeat the totals before them.
    """
    placed = lines.select(day_of("order_date").alias("ordered"), day_of("ship_date").alias("shipped"),
                          F.coalesce("quantity", F.lit(0)).alias("units")).where("shipped >= ordered")
    event = lambda day, ordered, shipped, units: F.struct(
        F.col(day).alias("day"), F.lit(ordered).alias("ordered_lines"), F.lit(shipped).alias("shipped_lines"), units.alias("units"))
    daily = (placed.select(F.inline(F.array(event("ordered", 1, 0, F.col("units")), event("shipped", 0, 1, -F.col("units")))))
                   .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("ordered_lines", "shipped_lines", "units")]))
    by_day = Window.orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quiet_until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    days = daily.select(F.col("day").alias("active"), "ordered_lines", "shipped_lines",
                        F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(so_far).alias("open_lines"),
                        F.sum("units").over(so_far).alias("open_units"), F.sequence("day", quiet_until).alias("days"))
    on_day = lambda c: F.when(F.col("day") == F.col("active"), F.col(c)).otherwise(0).alias(c)
    return (days.withColumn("day", F.explode("days"))
                .select("day", on_day("ordered_lines"), on_day("shipped_lines"), "open_lines", "open_units"))


def product_classes(lines: DataFrame) -> DataFrame:
    """Products ranked by revenue, with their class A, B or C by cumulative revenue.

    Products are range-partitioned by rank, and each partition starts from the
    totals of those before it, so no task ever sorts all products.
    """
    shared_dir(lines.sparkSession)
    better = [F.col("revenue").desc(), F.col("product_id").asc()]
    products = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
                     .agg(F.round(money_sum("sales"), 2).cast("decimal(24,2)").alias("revenue"),
                          F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
                     .repartitionByRange(*better).withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = products.groupBy("part").agg(F.sum("revenue").alias("sum"), F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("sum").over(Window.partitionBy()).cast("double").alias("total"))
    within = Window.partitionBy("part").orderBy(*better)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = products.join(starts, "part").select(
        "product_id", "revenue", "units", "total", (F.col("n_before") + F.row_number().over(within)).alias("rank"),
        (F.col("sum_before") + F.sum("revenue").over(so_far)).alias("through"))
    before = (F.col("through") - F.col("revenue")).cast("double")
    sold = F.col("total") > 0
    return ranked.select(
        "product_id", F.col("revenue").cast("double").alias("revenue"), "units", "rank",
        F.when(sold, F.col("through").cast("double") / F.col("total")).alias("cumulative_share"),
        F.when(sold & (before < A_PART * F.col("total")), "A").when(sold & (before < B_PART * F.col("total")), "B")
         .otherwise("C").alias("class"))

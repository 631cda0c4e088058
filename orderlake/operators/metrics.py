"""Dashboard measures: KPIs, trends, rankings, shares and size buckets.

"Orders" on the dashboard means order lines: the KPI counts every line and
the charts count lines with a non-null ``order_id``.  Customers are told
apart by name.  Revenue is the sum of non-null ``sales`` (0 when there is
none) and the average order value is that sum over the count of non-null
``sales``, a mean per line.

Every measure is a single aggregation that Spark combines partially on the
map side, so hot groups (a customer with a large share of the lines) cost no
more than others.  Rankings use ``orderBy(...).limit(k)``, which Spark plans
as a per-partition top-k followed by a small merge, with ties broken by the
key so the result is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    BUCKET_LABELS,
    day_of,
    lead_time_days,
    mean_of,
    money_sum,
    month_start,
    order_size_bucket,
    year_of,
)

GRAINS = {"Monthly": "month", "Daily": "day", "Yearly": "year"}
METRICS = {"Revenue": "revenue", "Orders": "orders", "Average Order Value": "avg_order_value"}


def _as_timestamp(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(str(value)))


def filter_orders(df: DataFrame, start=None, end=None, categories=None, segments=None,
                  whole_end_day: bool = False) -> DataFrame:
    """Dashboard filters, combined with AND.

    The date range applies only when both ends are given and keeps
    ``start <= order_date <= end`` with both taken at midnight, so later
    times on the end day are excluded (``whole_end_day=True`` keeps them);
    null dates drop.  Category and segment lists match exactly.  The date
    predicate is a plain comparison, so it reaches the Parquet scan.
    """
    if start is not None and end is not None:
        lo, hi = _as_timestamp(start), _as_timestamp(end)
        if whole_end_day:
            df = df.where((F.col("order_date") >= lo)
                          & (F.col("order_date") < F.timestamp_add("DAY", F.lit(1), hi)))
        else:
            df = df.where((F.col("order_date") >= lo) & (F.col("order_date") <= hi))
    if categories is not None:
        df = df.where(F.col("category").isin(list(categories)))
    if segments is not None:
        df = df.where(F.col("segment").isin(list(segments)))
    return df


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last non-null order date, time of day kept."""
    return df.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def kpis(df: DataFrame) -> DataFrame:
    """The four headline KPIs in one aggregation."""
    return df.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("sales").alias("total_revenue"),
        mean_of("sales").alias("avg_order_value"),
        F.count_distinct("customer_name").alias("unique_customers"),
    )


CUBE = ("month", "category", "segment")
# Orders of the dimensions whose beginnings are all of the cube's levels.
CUBE_ORDERS = [CUBE, ("category", "segment", "month"), ("segment", "month", "category")]
# Times the usual number of partitions for customers: their rows are sorted in each of these orders.
CUSTOMER_PARTS = 4


def _first_of_customer() -> dict[str, F.Column]:
    """For each level of the cube, whether a row is its customer's first with the same values there."""
    first = {}
    for order in CUBE_ORDERS:
        rows = Window.partitionBy("customer_name").orderBy(*order)
        new = first["total"] = F.row_number().over(rows) == 1
        for at, dimension in enumerate(order, start=1):
            new = new | ~F.col(dimension).eqNullSafe(F.lag(dimension).over(rows))
            first["+".join(d for d in CUBE if d in order[:at])] = new
    return first


def kpi_cube(df: DataFrame) -> DataFrame:
    """The headline KPIs for every subset of month, category and segment.

    ``level`` names the subset (``month+segment``, or ``total``); dimensions
    outside it are null.  Lines are first summed per customer name within the
    finest groups.  At each level a customer counts in the first of its rows with
    the same values, so customers add up like the other sums, and only the finest
    groups are expanded to the eight levels.
    """
    sums = (df.groupBy(month_start("order_date").alias("month"), "category", "segment", "customer_name")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.count("sales").alias("priced")))
    first = {f"new in {level}": new for level, new in _first_of_customer().items()}
    parts = CUSTOMER_PARTS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (sums.repartition(parts, "customer_name").withColumns(first).groupBy(*CUBE)
                  .agg(*[F.sum(c).alias(c) for c in ("lines", "sales", "priced")],
                       *[F.count_if(F.col(c) & F.col("customer_name").isNotNull()).alias(c) for c in first]))
    named = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE])
    level = F.when(named == "", "total").otherwise(named)
    return groups.cube(*CUBE).agg(
        level.alias("level"),
        F.sum("lines").alias("total_orders"),
        money_sum("sales").alias("total_revenue"),
        F.try_divide(F.sum("sales"), F.sum("priced")).alias("avg_order_value"),
        F.coalesce(*[F.when(level == c.removeprefix("new in "), F.sum(c)) for c in first]).alias("unique_customers"),
    ).select("level", *CUBE, "total_orders", "total_revenue", "avg_order_value", "unique_customers")


def trend_measures() -> list:
    return [money_sum("sales").alias("revenue"),
            mean_of("sales").alias("avg_order_value"),
            F.count("order_id").alias("orders")]


def period_key(grain: str) -> F.Column:
    grain = GRAINS.get(grain, grain)
    if grain == "month":
        return month_start("order_date").alias("month")
    if grain == "day":
        return day_of("order_date").alias("day")
    if grain == "year":
        return year_of("order_date").alias("year")
    raise ValueError(f"unknown grain {grain!r}")


def sales_trend(df: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue, average line value and line count per calendar period of the
    order date; lines without a date are dropped and empty periods do not
    appear."""
    return (df.where(F.col("order_date").isNotNull())
              .groupBy(period_key(grain)).agg(*trend_measures()))


def trend_series(df: DataFrame, grain: str = "Monthly", metric: str = "Revenue") -> DataFrame:
    """One series of the trend, as the dashboard's two selectors pick it:
    ``date`` (month start, day, or January 1 of the year) and ``value``."""
    g = GRAINS.get(grain, grain)
    m = METRICS.get(metric, metric)
    if m not in METRICS.values():
        raise ValueError(f"unknown metric {metric!r}")
    # Measures the selected series does not use are pruned by the optimizer.
    trend = sales_trend(df, g)
    date = F.make_date(F.col("year").cast("int"), F.lit(1), F.lit(1)) if g == "year" else F.col(g)
    return trend.select(date.alias("date"), F.col(m).cast("double").alias("value"))


def top_k(df: DataFrame, key: str, measure: F.Column, name: str, k: int) -> DataFrame:
    """The ``k`` groups of ``key`` with the largest ``measure``, ties by key
    ascending; null keys are dropped."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(measure.alias(name))
              .orderBy(F.col(name).desc(), F.col(key).asc())
              .limit(k))


def top_states(df: DataFrame, k: int = 7) -> DataFrame:
    """States by revenue; equal state names in different countries merge."""
    return top_k(df, "state", money_sum("sales"), "revenue", k)


def top_customers(df: DataFrame, k: int = 7) -> DataFrame:
    """Customer names by number of lines with an order id (not by revenue)."""
    return top_k(df, "customer_name", F.count("order_id"), "orders", k)


def revenue_share(top: DataFrame, value: str = "revenue") -> DataFrame:
    """Each row's share of the listed rows' total, null when that total is 0.

    ``top`` is a top-k result, so the global window sees at most k rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    return top.withColumn("share", F.try_divide(F.col(value), total))


def revenue_share_top_states(df: DataFrame, k: int = 5) -> DataFrame:
    return revenue_share(top_states(df, k)).orderBy(F.col("revenue").desc(), "state")


def bucket_labels(spark) -> DataFrame:
    """The three size buckets in display order (``bucket``, ``_ord``)."""
    labels = F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(i).alias("_ord"))
                       for i, b in enumerate(BUCKET_LABELS)])
    return spark.range(1).select(F.inline(labels))


def order_size_distribution(df: DataFrame) -> DataFrame:
    """Lines with an order id per size bucket, all three buckets present.

    One global aggregation with a conditional count per bucket, reshaped to
    three rows, so empty buckets come out as 0 without a join.
    """
    bucket = order_size_bucket("sales")
    counts = df.agg(*[F.count(F.when(bucket == b, F.col("order_id"))).alias(b) for b in BUCKET_LABELS])
    rows = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(b).cast("bigint").alias("orders"))
                     for b in BUCKET_LABELS])
    return counts.select(F.inline(rows))


def top_segments(df: DataFrame, k: int = 7) -> DataFrame:
    """Segments by revenue with their line and distinct-customer counts."""
    return (df.where(F.col("segment").isNotNull())
              .groupBy("segment")
              .agg(money_sum("sales").alias("revenue"),
                   F.count(F.lit(1)).alias("lines"),
                   F.count_distinct("customer_id").alias("customers"))
              .orderBy(F.col("revenue").desc(), F.col("segment").asc())
              .limit(k))


def category_distribution(df: DataFrame) -> DataFrame:
    """Revenue, lines and share of all revenue per sub-category, per category
    and in total, from one rollup; ``grouping_id`` tells a subtotal from a
    group whose value is null."""
    rolled = (df.rollup("category", "sub_category")
                .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"),
                     F.count(F.lit(1)).alias("lines"),
                     F.grouping_id().alias("_gid")))
    total = F.max(F.when(F.col("_gid") == 3, F.col("revenue"))).over(Window.partitionBy())
    level = (F.when(F.col("_gid") == 0, "sub_category")
              .when(F.col("_gid") == 1, "category").otherwise("total"))
    return rolled.select(level.alias("level"), "category", "sub_category",
                         F.col("revenue").cast("double").alias("revenue"),
                         F.col("lines").cast("bigint").alias("lines"),
                         F.try_divide(F.col("revenue"), total).alias("share"))


def order_efficiency(df: DataFrame, returns: DataFrame, by: str = "segment") -> DataFrame:
    """Lead-time mean, minimum and maximum and the share of returned lines per group."""
    from orderlake.operators.enrich import returned_flag

    lines = (df.where(F.col(by).isNotNull())
               .select(by, "order_id", lead_time_days().alias("lead_time_days")))
    flagged = returned_flag(lines, returns)
    return (flagged.groupBy(by)
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.avg("lead_time_days").alias("avg_lead_time"),
                        F.min("lead_time_days").alias("min_lead_time"),
                        F.max("lead_time_days").alias("max_lead_time"),
                        F.count_if("is_returned").alias("returned_lines"))
                   .withColumn("returned_share", F.try_divide(F.col("returned_lines"), F.col("lines"))))

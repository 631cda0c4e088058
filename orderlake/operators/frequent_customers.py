"""The most frequent customers of any range of months, from short summaries.

For blocks of 1, 2, 4, ... months, a summary lists the customers with more than
a thousandth of the block's lines, and at least its k most frequent ones.  It
has about a thousand rows at most, however many lines and customers there are.
A range adds up the summaries of its blocks.  A count can then miss at most a
thousandth of the range's lines, and so can the order of two customers.  In
blocks of up to a thousand lines everyone is listed and counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import month_start
from orderlake.operators.day_ranges import blocks_between, blocks_of

# Part of a block's lines up to which a customer may be left out.
MAX_ERROR = 0.001


def month_number(month: Column) -> Column:
    return (F.year(month) * 12 + F.month(month) - 1).cast("bigint")


def summarize_months(lines: DataFrame, k: int = 7, max_error: float = MAX_ERROR) -> DataFrame:
    """(``size``, ``block``, ``customer_name``, ``lines``): block b of size s
    holds 2^s months.  Lines need a date, an order id and a customer name."""
    named = lines.where(F.col("order_date").isNotNull() & F.col("order_id").isNotNull() & F.col("customer_name").isNotNull())
    months = (named.groupBy(month_number(month_start()).alias("month"), "customer_name")
                   .agg(F.count(F.lit(1)).alias("lines")))
    blocks = (months.select("customer_name", "lines", F.explode(blocks_of(F.col("month"))).alias("at"))
                    .groupBy("at.size", "at.block", "customer_name").agg(F.sum("lines").alias("lines")))
    sizes = blocks.groupBy("size", "block").agg(F.sum("lines").alias("all_lines"))
    frequent = blocks.join(sizes, ["size", "block"]).where(F.col("lines") > F.col("all_lines") * max_error)
    # The leaders are taken in any case; Spark limits each block to k rows before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("size", "block").orderBy(F.desc("lines"), "customer_name"))
    leaders = blocks.withColumn("rank", rank).where(F.col("rank") <= k)
    return frequent.select(*blocks.columns).unionByName(leaders.select(*blocks.columns)).distinct()


def top_of_every_range(summaries: DataFrame, k: int = 7) -> DataFrame:
    """The k most frequent customers of every range of months between the first and the last."""
    single = summaries.where("size = 0").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    months = single.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("month"))
    ranges = months.select(F.col("month").alias("first")).join(months.select(F.col("month").alias("last")),
                                                               F.col("first") <= F.col("last"))
    split = ranges.select("first", "last", F.explode(blocks_between(F.col("first"), F.col("last"))).alias("at"))
    counts = (split.select("first", "last", "at.size", "at.block").join(summaries, ["size", "block"])
                   .groupBy("first", "last", "customer_name").agg(F.sum("lines").alias("est_orders")))
    rank = F.row_number().over(Window.partitionBy("first", "last").orderBy(F.desc("est_orders"), "customer_name"))

    def start(number: str) -> Column:
        return F.make_date(F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"), F.lit(1))

    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        start("first").alias("first_month"), start("last").alias("last_month"), "customer_name", "est_orders")

"""Totals for any range of days from few stored rows.

Lines are summed for blocks of 1, 2, 4, 8, ... days.  Any range is made of at
most two blocks of each size, so a range of years reads about twenty rows, and
very many different ranges can be answered by one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import day_of

# Sizes of blocks as powers of two; the largest holds 179 years.
SIZES = 17


def day_number(day: str | Column) -> Column:
    return F.unix_date(F.col(day) if isinstance(day, str) else day).cast("bigint")


def block_totals(lines: DataFrame) -> DataFrame:
    """(``size``, ``block``, ``lines``, ``sales``): block b of size s holds the days from b * 2^s on."""
    days = (lines.where(F.col("order_date").isNotNull())
                 .groupBy(day_number(day_of()).alias("day"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales").cast("decimal(38,6)")).alias("sales")))
    return (days.select("lines", "sales", F.explode(blocks_of(F.col("day"))).alias("at")).groupBy("at.size", "at.block")
                .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")))


def blocks_of(number: Column) -> Column:
    """The block of each size (``size``, ``block``) that holds a number."""
    return F.array(*[F.struct(F.lit(s).alias("size"), F.shiftright(number, s).alias("block")) for s in range(SIZES)])


def blocks_between(first: Column, last: Column) -> Column:
    """The blocks (``size``, ``block``) that make up the numbers from ``first`` to ``last``."""
    blocks = []
    for size in range(SIZES):
        # Whole blocks of this size in the range; an odd one at either end has no partner in the next size.
        low = F.shiftright(first + ((1 << size) - 1), size)
        high = F.shiftright(last + 1, size)
        odd = F.pmod(low, F.lit(2))
        for at, taken in ((low, (odd == 1) & (low < high)), (high - 1, (F.pmod(high, F.lit(2)) == 1) & (low + odd < high))):
            blocks.append(F.when(taken, F.struct(F.lit(size).alias("size"), at.alias("block"))))
    return F.array_compact(F.array(*blocks))


def range_totals(ranges: DataFrame, totals: DataFrame, first: str = "first_day", last: str = "last_day") -> DataFrame:
    """``lines`` and ``sales`` of every distinct range of days."""
    split = ranges.select(first, last).distinct().withColumn("at", F.explode_outer(blocks_between(day_number(first), day_number(last))))
    split = split.select(first, last, "at.size", "at.block")
    return (split.join(totals, ["size", "block"], "left").groupBy(first, last)
                 .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")))


def share_while_active(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Each customer id's part in all revenue between its own first and last order day."""
    dated = lines.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    own = dated.groupBy("customer_id").agg(
        F.min(day_of()).alias("first_day"), F.max(day_of()).alias("last_day"),
        F.coalesce(F.sum(F.col("sales").cast("decimal(38,6)")), F.lit(0)).alias("own"))
    both = own.join(range_totals(own, totals), ["first_day", "last_day"])
    own_revenue, total = (F.round(c, 2).cast("double") for c in ("own", "sales"))
    return both.select("customer_id", "first_day", "last_day", own_revenue.alias("own_revenue"),
                       F.col("lines").alias("total_orders"), total.alias("total_revenue"),
                       F.when(total > 0, own_revenue / total).alias("share"))

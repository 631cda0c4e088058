"""Lead times that count unshipped orders: the Kaplan-Meier estimate.

Leaving out lines that still wait makes lead times look short, since the
longest ones are the last to be known.  Here an open line counts as waiting up
to the day it was last seen, and only then drops out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import elapsed_days

# The estimate is rounded to this many decimals, so that a share of one half counts as reached.
DECIMALS = 9


def still_waiting(lines: DataFrame, by: str = "segment") -> DataFrame:
    """For each group and number of days: the share of lines not yet shipped
    after that time (``waiting_share``), with the ``lines`` and ``open_lines``
    that end there.

    Lines are counted by whole days first, so the windows see one row for each
    day that a line can take.  Lines that end before they were ordered are dropped.
    """
    days = elapsed_days("order_date", F.coalesce("ship_date", "loaded_at"))
    ended = (lines.where(F.col("order_date").isNotNull() & F.col(by).isNotNull())
                  .select(by, days.alias("days"), F.col("ship_date").isNull().alias("open")).where("days >= 0")
                  .groupBy(by, "days").agg(F.count(F.lit(1)).alias("lines"), F.count_if("open").alias("open_lines")))
    later = Window.partitionBy(by).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(by).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = 1 - (F.col("lines") - F.col("open_lines")) / F.sum("lines").over(later)
    ended = ended.withColumn("left", left)
    share = F.when(F.min("left").over(earlier) <= 0, 0.0).otherwise(F.exp(F.sum(F.ln(F.nullif("left", F.lit(0)))).over(earlier)))
    return ended.select(by, "days", "lines", "open_lines", F.round(share, DECIMALS).alias("waiting_share"))


def lead_time_quantiles(lines: DataFrame, by: str = "segment") -> DataFrame:
    """Median and 90th-percentile lead time of each group; null where too many lines still wait."""
    def reached(share: float) -> Column:
        return F.min(F.when(F.col("waiting_share") <= share, F.col("days")))

    return still_waiting(lines, by).groupBy(by).agg(
        F.sum("lines").alias("lines"), F.sum("open_lines").alias("open_lines"),
        reached(0.5).alias("median_days"), reached(0.1).alias("p90_days"))

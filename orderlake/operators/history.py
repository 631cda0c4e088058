"""Type-2 history of customer attributes, safe for very heavy customers.

A version is a maximal run of consecutive lines (ordered by order date, then
row id) whose attribute tuple is unchanged.  Finding runs needs each line's
predecessor, and a window over the whole customer would put a customer with
a large share of the lines into a single task.  The job therefore works in
chunks of one customer and one calendar day:

1. Within a chunk (a window over ``(customer_id, day)``), lines get their
   local predecessor and a change flag; the chunk's first and last tuples and
   its number of changes are aggregated.
2. Over chunks (one row per customer and day, so at most the number of days
   in the data's span per customer), the predecessor of each chunk's first
   line is the previous chunk's last tuple, and a running sum of changes
   gives each chunk its version offset.
3. Lines collapse to runs within their chunk first, and runs get
   ``version = offset + running changes within the chunk``; the versions
   are aggregated, and each version's end comes from a join with the next
   version number, not from a window over the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["customer_name", "segment", "city", "state", "country"]


def customer_history(lines: DataFrame, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """Type-2 versions of ``attributes`` per customer id (see the module notes)."""
    values = F.struct(*[F.col(a) for a in attributes])
    base = (lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                 .select("customer_id", "row_id", "order_date", *attributes)
                 .withColumn("_day", F.to_date("order_date"))
                 .withColumn("_t", values))

    in_chunk = Window.partitionBy("customer_id", "_day").orderBy("order_date", "row_id")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (base.withColumn("_prev", F.lag("_t").over(in_chunk))
                 .withColumn("_first_in_chunk", F.col("_prev").isNull())
                 .withColumn("_local_change",
                             F.when(~F.col("_first_in_chunk") & ~F.col("_prev").eqNullSafe(F.col("_t")), 1)
                              .otherwise(0))
                 .withColumn("_local_changes", F.sum("_local_change").over(running)))

    # Lines collapse to runs within a chunk; only runs travel further.
    runs = (local.groupBy("customer_id", "_day", "_local_changes")
                 .agg(F.min_by("_t", F.struct("order_date", "row_id")).alias("_t"),
                      F.min("order_date").alias("_from"),
                      F.count(F.lit(1)).alias("_lines")))
    chunks = (runs.groupBy("customer_id", "_day")
                  .agg(F.min_by("_t", F.col("_local_changes")).alias("_first_t"),
                       F.max_by("_t", F.col("_local_changes")).alias("_last_t"),
                       F.max("_local_changes").alias("_changes")))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    chunks = (chunks.withColumn("_prev_last", F.lag("_last_t").over(by_day))
                    .withColumn("_starts_version",
                                F.when(F.col("_prev_last").isNull()
                                       | ~F.col("_prev_last").eqNullSafe(F.col("_first_t")), 1).otherwise(0))
                    .withColumn("_through",
                                F.sum(F.col("_starts_version") + F.col("_changes")).over(
                                    by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                    .select("customer_id", "_day", "_starts_version",
                            (F.col("_through") - F.col("_changes") - F.col("_starts_version")).alias("_offset")))

    versioned = (runs.join(chunks, ["customer_id", "_day"])
                     .withColumn("version",
                                 (F.col("_offset") + F.col("_starts_version") + F.col("_local_changes"))
                                 .cast("bigint")))
    versions = (versioned.groupBy("customer_id", "version")
                         .agg(F.min_by("_t", F.col("_from")).alias("_v"),
                              F.min("_from").alias("valid_from"),
                              F.sum("_lines").alias("lines")))
    following = versions.select("customer_id", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["customer_id", "version"], "left")
                    .select("customer_id", "version", *[F.col("_v")[a].alias(a) for a in attributes],
                            "valid_from", "valid_to", "lines",
                            F.col("valid_to").isNull().alias("is_current")))

"""Reports over every delivery of a line, not only the current one.

A line is landed again when it is corrected or re-sent, and copies of one
delivery land in the same file.  Everything here sorts the deliveries of a
``row_id`` once; a ``row_id`` has few of them, so the work stays balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from orderlake.functions.columns import month_start

NOT_COMPARED = {"row_id", "source_file", "loaded_at"}


def by_loading() -> WindowSpec:
    """The deliveries of a line, in the order they landed."""
    return Window.partitionBy("row_id").orderBy("loaded_at")


def deliveries(landed: DataFrame) -> DataFrame:
    """One row per ``row_id`` and ``loaded_at``: copies of a delivery count once."""
    repeated = F.coalesce(F.lag("loaded_at").over(by_loading()) == F.col("loaded_at"), F.lit(False))
    return landed.withColumn("_copy", repeated).where(~F.col("_copy")).drop("_copy")


def line_changes(landed: DataFrame) -> DataFrame:
    """Change feed: each delivery compared with the one before it.

    ``change`` is ``new`` for the first delivery of a line, ``corrected`` when
    any column but the file and the load time differs (null equal to null,
    text exactly), else ``repeated``.
    """
    compared = sorted(set(landed.columns) - NOT_COMPARED)
    rows = (deliveries(landed)
            .withColumn("delivery", F.row_number().over(by_loading()).cast("bigint"))
            .withColumn("_before", F.lag(F.struct(*compared)).over(by_loading())))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in compared]))
    rows = rows.withColumn("_differing", F.when(F.col("delivery") > 1, differing))
    corrected = F.size("_differing") > 0
    return rows.select(
        "row_id", "loaded_at", "delivery",
        F.when(F.col("delivery") == 1, "new").when(corrected, "corrected").otherwise("repeated").alias("change"),
        F.when(corrected, F.array_join("_differing", ",")).alias("changed_columns"),
        F.col("_before")["sales"].alias("previous_sales"), "sales")


def revenue_as_reported(landed: DataFrame) -> DataFrame:
    """Monthly revenue as it was known at the start of every later month.

    A delivery adds its line at the first report date after it landed and takes
    it back at the first one after the next delivery landed.  These changes are
    summed per report date and month; what follows runs over calendar months
    only.  Amounts are summed as decimals, so that what is taken back cancels.
    """
    def first_report(loaded):
        return F.add_months(F.trunc(loaded, "month"), 1)

    rows = (deliveries(landed.select("row_id", "loaded_at", "order_date", "sales"))
            .select(month_start("order_date").alias("month"),
                    F.coalesce(F.col("sales"), F.lit(0.0)).cast("decimal(28,8)").alias("amount"),
                    first_report("loaded_at").alias("since"),
                    first_report(F.lead("loaded_at").over(by_loading())).alias("until"))
            .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))
    change = lambda date, sign: F.struct(F.col(date).alias("as_of"), F.lit(sign).alias("lines"),
                                         (F.col("amount") * sign).cast("decimal(28,8)").alias("amount"))
    changes = rows.select("month", F.inline(F.array_compact(F.array(
        change("since", 1), F.when(F.col("until").isNotNull(), change("until", -1))))))
    monthly = changes.groupBy("month", "as_of").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))

    in_month = Window.partitionBy("month").orderBy("as_of")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = F.coalesce(F.add_months(F.lead("as_of").over(in_month), -1), F.col("last"))
    return (monthly.withColumn("last", F.max("as_of").over(Window.partitionBy()))
                   .select("month", F.sum("lines").over(so_far).alias("lines"), F.sum("amount").over(so_far).alias("amount"),
                           F.sequence("as_of", stays, F.expr("interval 1 month")).alias("dates"))
                   .where(F.col("month").isNotNull() & (F.col("lines") > 0))
                   .select(F.explode("dates").alias("as_of"), "month", "lines", F.col("amount").cast("double").alias("revenue")))

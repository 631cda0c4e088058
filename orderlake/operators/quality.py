"""Data-quality checks on the landed data: quarantine, per-file audit,
orphans, catalog coverage and one summary table of defect counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import money_sum, month_start, normal_text
from orderlake.operators.catalog import rejected_payloads

BLANK = r"^\s*$"


def failure_reason() -> F.Column:
    """First failing check of a line, in a fixed order; null when it passes."""
    return (F.when(F.col("order_id").isNull() | F.col("order_id").rlike(BLANK), F.lit("missing_order_id"))
             .when(F.col("order_date").isNull(), F.lit("missing_order_date"))
             .when(F.col("sales").isNull(), F.lit("missing_sales")))


def split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines that pass unchanged, failing lines with ``reason``).

    Negative lead times and zero or negative amounts pass: they are kept as
    delivered.
    """
    tagged = lines.withColumn("_reason", failure_reason())
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    failed = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, failed


def load_audit(landed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landed file: rows, copies, re-deliveries, order-date range and late rows.

    A re-delivery is a row whose ``row_id`` also landed with an earlier
    ``loaded_at``.  Rows are first reduced per (file, row id), which collapses
    copies map-side however many there are, and only then joined with the
    earliest landing per ``row_id``; the per-file totals are a second
    partially combined aggregation with no distinct aggregate.
    """
    late_micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("loaded_at"))
    per_row = (landed.groupBy("source_file", "row_id")
                     .agg(F.count(F.lit(1)).alias("_rows"),
                          F.max("loaded_at").alias("_loaded_at"),
                          F.min("loaded_at").alias("_first_here"),
                          F.min("order_date").alias("_min_od"),
                          F.max("order_date").alias("_max_od"),
                          F.count_if(F.col("order_date").isNotNull()
                                     & (late_micros > F.lit(late_days * 86_400_000_000))).alias("_late")))
    first = per_row.groupBy("row_id").agg(F.min("_first_here").alias("_first_loaded"))
    return (per_row.join(first, "row_id")
                   .groupBy("source_file")
                   .agg(F.max("_loaded_at").alias("loaded_at"),
                        F.sum("_rows").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_row_ids"),
                        F.count_if(F.col("_loaded_at") > F.col("_first_loaded")).alias("redeliveries"),
                        F.min("_min_od").alias("min_order_date"),
                        F.max("_max_od").alias("max_order_date"),
                        F.sum("_late").cast("bigint").alias("late_rows"))
                   .select("source_file", "loaded_at", "rows", "distinct_row_ids",
                           (F.col("rows") - F.col("distinct_row_ids")).alias("copies"),
                           "redeliveries", "min_order_date", "max_order_date", "late_rows"))


def order_ids(landed: DataFrame) -> DataFrame:
    """Distinct non-null order ids of the landed lines (partially aggregated
    before the shuffle, so repeated ids cost little)."""
    return landed.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def orphan_returns(returns: DataFrame, landed: DataFrame) -> DataFrame:
    """Return records whose order id is null or matches no landed line,
    grouped by identical record."""
    known = order_ids(landed)
    unmatched = (returns.where(F.col("order_id").isNotNull())
                        .join(known, "order_id", "left_anti"))
    orphans = unmatched.unionByName(returns.where(F.col("order_id").isNull()))
    return (orphans.groupBy("returned", "order_id", "market")
                   .agg(F.count(F.lit(1)).alias("records")))


def unmatched_catalog_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sold product names with no catalog title (exact, null equal to null),
    with their line counts and revenue."""
    sold = (lines.groupBy("product_name")
                 .agg(F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("revenue")))
    titles = catalog.select(F.col("title").alias("_title")).distinct()
    return (sold.join(titles, sold["product_name"].eqNullSafe(titles["_title"]), "left_anti")
                .select("product_name", "lines", "revenue"))


def catalog_match_normalized(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per sold product name: catalog objects whose title matches exactly and
    after normalization (Unicode NFC, trimmed and collapsed white space, lower
    case).  Names are reduced to distinct values before the Python
    normalization runs."""
    names = (lines.where(F.col("product_name").isNotNull())
                  .groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"))
                  .withColumn("_norm", normal_text(F.col("product_name"))))
    exact = (catalog.where(F.col("title").isNotNull())
                    .groupBy(F.col("title").alias("product_name"))
                    .agg(F.count(F.lit(1)).alias("exact_matches")))
    normalized = (catalog.where(F.col("title").isNotNull())
                         .groupBy(F.col("title").alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
                         .groupBy(normal_text(F.col("_t")).alias("_norm"))
                         .agg(F.sum("_n").alias("normalized_matches")))
    return (names.join(exact, "product_name", "left")
                 .join(normalized, "_norm", "left")
                 .select("product_name", "lines",
                         F.coalesce("exact_matches", F.lit(0)).cast("bigint").alias("exact_matches"),
                         F.coalesce("normalized_matches", F.lit(0)).cast("bigint").alias("normalized_matches")))


def _check_rows(frame: DataFrame, exprs: dict[str, F.Column]) -> DataFrame:
    """One aggregation over ``frame``, reshaped to (check, value) rows."""
    row = frame.agg(*[e.cast("bigint").alias(name) for name, e in exprs.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("value")) for name in exprs])
    return row.select(F.inline(pairs))


def data_quality_report(landed: DataFrame, current: DataFrame, returns: DataFrame,
                        payloads: DataFrame) -> DataFrame:
    """Counts of the known defects, one row per check name."""
    copies = landed.groupBy("row_id", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    per_id = copies.groupBy("row_id").agg(F.count(F.lit(1)).alias("_versions"),
                                          F.sum("_n").alias("_rows"))
    landed_checks = _check_rows(per_id, {
        "rows": F.coalesce(F.sum("_rows"), F.lit(0)),
        "current_rows": F.count(F.lit(1)),
        "exact_copies": F.coalesce(F.sum("_rows") - F.sum("_versions"), F.lit(0)),
        "redelivered_ids": F.count_if(F.col("_versions") > 1),
    })
    null_cols = ["order_id", "order_date", "ship_date", "sales", "customer_name", "state", "product_name"]
    current_checks = _check_rows(current, {
        **{f"null_{c}": F.count_if(F.col(c).isNull()) for c in null_cols},
        "negative_lead_time": F.count_if(F.col("ship_date") < F.col("order_date")),
        "nonpositive_sales": F.count_if(F.col("sales") <= 0),
    })
    known = order_ids(landed)
    orphan_count = (returns.where(F.col("order_id").isNotNull())
                           .join(known, "order_id", "left_anti"))
    return_checks = _check_rows(returns, {"returns_rows": F.count(F.lit(1))})
    orphan_checks = _check_rows(orphan_count, {"orphan_returns": F.count(F.lit(1))})
    rejected_checks = _check_rows(rejected_payloads(payloads), {"rejected_payloads": F.count(F.lit(1))})
    parts = [landed_checks, current_checks, return_checks, orphan_checks, rejected_checks]
    return reduce(DataFrame.unionByName, parts)


def joined_revenue(lines: DataFrame, returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explain by order month how the fact's revenue exceeds that of its lines.

    A line that matches r return records and c catalog objects stands r * c
    times in the fact (each at least once).  The matches are counted per key
    first, so no line is repeated here.  Lines without a date form a month of
    their own.
    """
    def matches(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias(f"_{name}")).agg(F.count(F.lit(1)).alias(name))

    counted = (lines.join(matches(returns, "order_id", "returns"), F.col("order_id").eqNullSafe(F.col("_returns")), "left")
                    .join(matches(catalog, "title", "objects"), F.col("product_name").eqNullSafe(F.col("_objects")), "left"))
    r, c = (F.coalesce(n, F.lit(1)).cast("int") for n in ("returns", "objects"))
    sales = F.coalesce("sales", F.lit(0)).cast("decimal(24,6)")
    amounts = {"line_revenue": sales, "returns_excess": sales * (r - 1), "catalog_excess": sales * r * (c - 1),
               "fact_revenue": sales * r * c}
    return counted.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum((r * c).cast("bigint")).alias("fact_rows"),
        *[F.round(F.sum(v), 2).cast("double").alias(n) for n, v in amounts.items()])

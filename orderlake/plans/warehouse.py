"""Warehouse jobs: staging, the enriched fact, the star schema, views,
exports and the incremental fact load.

Jobs that publish write into a catalog database (by default one per landing
folder, see ``orderlake.plans.common.default_database``) and return the
published rows read back from the catalog, so callers never recompute the
plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas, sources
from orderlake.functions.columns import flatten_rating, lead_time_days, month_start, normalize_columns
from orderlake.operators import catalog as cat
from orderlake.operators import quality, star
from orderlake.operators.current import current_lines, whole_current_lines
from orderlake.operators.enrich import join_catalog, join_returns, sent_if_small, stored_and_small
from orderlake.operators.fact import build_fact
from orderlake.plans.common import catalog, current, default_database
from orderlake.session import ensure_database, job_dir, qualified
from orderlake.sinks.files import write_csv
from orderlake.sinks.releases import NewRelease
from orderlake.sinks.tables import conform_schema, merge_by_key, overwrite_table, publish, write_counted
from orderlake.sources.files import read_csv
from orderlake.sources.workbook import SHEETS, present_columns, read_tagged_rows, sheet_rows

# Coarse partition of tables merged by ``row_id``: new volume brings new,
# larger row ids, so a batch touches few of these buckets, about 100 MB each.
ROW_BLOCK = 2_000_000

# The fact as reports read it, partitioned by order month.
MONTHLY_FACT = "fact_orders_by_month"


def row_block() -> F.Column:
    """Block of consecutive row ids, the partition of row-id-merged tables."""
    return F.floor(F.col("row_id") / F.lit(ROW_BLOCK)).cast("bigint")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched order-line fact (not published)."""
    return build_fact(current(spark, data_dir), sources.order_returns(spark, data_dir),
                      catalog(spark, data_dir))


def whole_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fact`` for jobs that write all its columns: few of its lines are shuffled."""
    return enrich_whole(sources.order_lines(spark, data_dir), sources.order_returns(spark, data_dir),
                        catalog(spark, data_dir))


def enrich_whole(landed: DataFrame, returns: DataFrame, items: DataFrame) -> DataFrame:
    """The fact of landed lines, for jobs that write all its columns."""
    return build_fact(whole_current_lines(landed), sent_if_small(returns), sent_if_small(items))


def build_fact_orders(spark: SparkSession, data_dir: str, database: str | None = None,
                      csv_dir: str | None = None) -> DataFrame:
    """Build the fact, replace ``fact_orders`` and export it as CSV.

    The CSV export goes to ``csv_dir`` or to a new folder under the shared
    work folder; the published table is returned.
    """
    db = database or default_database(data_dir)
    overwrite_table(whole_fact(spark, data_dir), "fact_orders", db)
    published = spark.table(qualified(db, "fact_orders"))
    write_csv(published, csv_dir or job_dir(spark, "fact_orders_csv", fresh=True), mode="errorifexists")
    return published


def fact_orders_by_month(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish the fact partitioned by the month of the order date, replacing
    the last publication, so that reports over a date range read its months only."""
    db = database or default_database(data_dir)
    returns, few_returns = stored_and_small(sources.order_returns(spark, data_dir))
    items, few_items = stored_and_small(catalog(spark, data_dir))
    lines = whole_current_lines(sources.order_lines(spark, data_dir)).withColumn("order_month", month_start("order_date"))
    # Rebalancing writes few files for each month and splits large months.  Lines
    # are shorter before they have catalog texts, but joins that shuffle would deal them anew.
    if few_returns and few_items:
        monthly = build_fact(lines.hint("rebalance", "order_month"), F.broadcast(returns), F.broadcast(items))
    else:
        monthly = build_fact(lines, returns, items).hint("rebalance", "order_month")
    overwrite_table(monthly, MONTHLY_FACT, db, partition_by=["order_month"])
    return spark.table(qualified(db, MONTHLY_FACT))


def publish_workbook_sheets(spark: SparkSession, folder: str, database: str, **options) -> dict[str, DataFrame]:
    """Publish the sheets of a folder of workbooks as ``sheet_orders``,
    ``sheet_returns`` and ``sheet_people``; a missing sheet is an error.

    Each workbook is decoded once, into ``sheet_rows``.  ``options`` are those
    of ``read_tagged_rows``.  Columns that no workbook has are left out.
    """
    overwrite_table(read_tagged_rows(spark, folder, **options), "sheet_rows", database)
    tagged, published = spark.table(qualified(database, "sheet_rows")), {}
    for name in SHEETS:
        table = f"sheet_{name.lower()}"
        rows = sheet_rows(tagged, name)
        rows = rows.select(*present_columns(tagged, name) or rows.columns)  # a sheet without a header is empty
        overwrite_table(normalize_columns(rows), table, database)
        published[name] = spark.table(qualified(database, table))
    return published


def orders_from_workbooks(spark: SparkSession, folder: str, database: str, date_format: str | None = None) -> DataFrame:
    """Current lines, with their lead times, of workbooks as people keep them:
    with error cells, dates in several forms and missing columns.

    The product, customer and people dimensions are published from the same
    lines.  One whose columns no workbook has is skipped; ``workbook_dimensions``
    tells the status of each.
    """
    sheets = publish_workbook_sheets(spark, folder, database, date_format=date_format, absent_columns=True)
    lines = current_lines(sheets["Orders"])
    status = publish({"dim_product": star.keyed_dim_product(lines), "dim_customer": star.keyed_dim_customer(lines),
                      "dim_people": star.dim_people(lines)}, database)
    overwrite_table(status, "workbook_dimensions", database)
    return lines.withColumn("lead_time_days", lead_time_days())


def fact_from_workbooks(spark: SparkSession, folder: str, payloads: DataFrame, database: str) -> DataFrame:
    """The enriched fact of a folder of order workbooks and the landed catalog responses."""
    sheets = publish_workbook_sheets(spark, folder, database)
    overwrite_table(build_fact(current_lines(sheets["Orders"]), sheets["Returns"], cat.current_catalog(payloads)),
                    "fact_from_workbooks", database)
    return spark.table(qualified(database, "fact_from_workbooks"))


def join_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with the return flag: one row per matching return record."""
    lines = current(spark, data_dir).select("row_id", "order_id")
    return join_returns(lines, sources.order_returns(spark, data_dir)).select("row_id", "order_id", "returned")


def join_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with catalog attributes: one row per matching catalog object."""
    lines = current(spark, data_dir).select("row_id", "product_name", "category")
    return (join_catalog(lines, catalog(spark, data_dir))
            .select("row_id", "product_name", "category", "id", "title", "price",
                    "category_api", "rating_rate", "rating_count"))


def current_order_lines(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Current lines, merged by ``row_id`` into ``current_order_lines``.

    The table is partitioned by blocks of row ids; a merge rewrites only the
    blocks its rows fall in.
    """
    lines = whole_current_lines(sources.order_lines(spark, data_dir))
    merge_by_key(lines, "current_order_lines", ["row_id"], [F.col("loaded_at").desc()],
                 database=database or default_database(data_dir),
                 bucket_col="row_block", bucket_expr=row_block(), keys_once=True)
    return lines


def quarantined_order_lines(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Set aside the current lines that no report can place.

    They are written whole, with the reason, to ``quarantined_order_lines``; all
    others go unchanged to ``valid_order_lines``.
    """
    db = database or default_database(data_dir)
    valid, failed = quality.split_valid(whole_current_lines(sources.order_lines(spark, data_dir)))
    overwrite_table(valid, "valid_order_lines", db)
    overwrite_table(failed, "quarantined_order_lines", db)
    return spark.table(qualified(db, "quarantined_order_lines")).select("row_id", "source_file", "reason")


def reload_fact_csv(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Export the fact as CSV and read it back under the fact's schema."""
    path = csv_dir or job_dir(spark, "fact_csv_roundtrip", fresh=True)
    write_csv(whole_fact(spark, data_dir), path, mode="errorifexists")
    return read_csv(spark, path, schema=schemas.FACT_ORDERS)


def stage_raw_tables(spark: SparkSession, data_dir: str, database: str | None = None,
                     jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Stage the three sheets and the catalog as ``orders_raw``, ``returns_raw``,
    ``people_raw`` and ``api_products_raw``, each fully replaced.

    Column names are normalized on all four.  With ``jdbc_url`` the tables are
    written over JDBC instead of to the catalog.
    """
    db = database or default_database(data_dir)
    items = cat.catalog_items(sources.catalog_payloads(spark, data_dir)).select(*cat.ITEM_COLUMNS)
    staged = {
        "orders_raw": normalize_columns(sources.order_lines(spark, data_dir)),
        "returns_raw": normalize_columns(sources.order_returns(spark, data_dir)),
        "people_raw": normalize_columns(sources.region_managers(spark, data_dir)),
        "api_products_raw": normalize_columns(flatten_rating(items)),
    }
    report = []
    for name, df in staged.items():
        if jdbc_url:
            from orderlake.sinks.jdbc import replace_jdbc_table

            replace_jdbc_table(df, jdbc_url, name, jdbc_properties or {})
            rows = df.count()
        else:
            rows = write_counted(df, name, db)
        report.append((name, rows))
    return spark.createDataFrame(report, "table string, rows bigint")


def build_star_schema(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish the fact and the product, customer and people dimensions,
    skipping empty tables; report each table's status and row count.

    The dimensions are derived from the published fact, so they are computed
    from its stored rows rather than by re-running the enrichment; each
    carries its surrogate key (a hash of the whole tuple).
    """
    db = database or default_database(data_dir)
    ensure_database(spark, db)
    first = publish({"fact_orders": conform_schema(whole_fact(spark, data_dir), keep_decimals=True)}, db)
    published = spark.table(qualified(db, "fact_orders")) if first.first()["status"] == "loaded" else None
    base = published if published is not None else fact(spark, data_dir)
    rest = publish({
        "dim_product": star.keyed_dim_product(base),
        "dim_customer": star.keyed_dim_customer(base),
        "dim_people": star.dim_people(base),
        "dim_api_product": None,
    }, db)
    return first.unionByName(rest)


def write_star_release(release: NewRelease, rows: DataFrame) -> NewRelease:
    """Write the fact and its dimensions into one release; publish it to switch readers to all of them."""
    published = release.write("fact_orders", conform_schema(rows, keep_decimals=True))
    for name, dimension in (("dim_product", star.keyed_dim_product), ("dim_customer", star.keyed_dim_customer),
                            ("dim_people", star.dim_people)):
        release.write(name, dimension(published))
    return release


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (product_id, product_name, category, sub_category) of the current lines."""
    return star.dim_product(current(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and delivery-place tuples of the current lines."""
    return star.dim_customer(current(spark, data_dir))


def dim_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer names of the current lines."""
    return star.dim_people(current(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str, database: str | None = None,
                   write: bool = True) -> DataFrame:
    """Product and customer keys per current line; the same keys are added to
    the published ``dim_product`` and ``dim_customer``."""
    lines = current(spark, data_dir)
    if write:
        db = database or default_database(data_dir)
        overwrite_table(star.keyed_dim_product(lines), "dim_product", db)
        overwrite_table(star.keyed_dim_customer(lines), "dim_customer", db)
    return lines.select("row_id", star.product_key().alias("product_key"),
                        star.customer_key().alias("customer_key"))


VIEW_FACT_SQL = """
CREATE OR REPLACE VIEW {db}.v_fact_orders AS
SELECT f.row_id, f.order_date, f.sales,
       f.product_key, p.product_id, p.product_name, p.category, p.sub_category,
       f.customer_key, c.customer_id, c.customer_name, c.segment, c.city, c.state, c.country
FROM {db}.view_lines f
JOIN {db}.view_products p ON f.product_key = p.product_key
JOIN {db}.view_customers c ON f.customer_key = c.customer_key
"""

VIEW_KPI_SQL = """
CREATE OR REPLACE VIEW {db}.v_kpi_summary AS
SELECT count(1) AS total_orders,
       CAST(coalesce(sum(sales), 0) AS DOUBLE) AS total_revenue,
       try_divide(CAST(sum(sales) AS DOUBLE), count(sales)) AS avg_order_value,
       count(DISTINCT customer_name) AS unique_customers
FROM {db}.view_lines
"""

VIEW_TREND_SQL = """
CREATE OR REPLACE VIEW {db}.v_trend_monthly AS
SELECT trunc(CAST(order_date AS DATE), 'MM') AS month,
       CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue,
       try_divide(CAST(sum(sales) AS DOUBLE), count(sales)) AS avg_order_value,
       count(order_id) AS orders
FROM {db}.view_lines
WHERE order_date IS NOT NULL
GROUP BY 1
"""


def analytical_views(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish keyed fact and dimensions and create the catalog views: the
    fact joined to its dimensions by surrogate key, the KPIs and the monthly
    trend.  Returns the rows of the joined fact view.

    The views have tables of their own, which no other job replaces."""
    db = database or default_database(data_dir)
    keyed = star.with_star_keys(whole_current_lines(sources.order_lines(spark, data_dir)))
    overwrite_table(keyed, "view_lines", db)
    lines = spark.table(qualified(db, "view_lines"))
    overwrite_table(star.keyed_dim_product(lines), "view_products", db)
    overwrite_table(star.keyed_dim_customer(lines), "view_customers", db)
    for sql in (VIEW_FACT_SQL, VIEW_KPI_SQL, VIEW_TREND_SQL):
        spark.sql(sql.format(db=f"`{db}`"))
    return spark.table(f"`{db}`.v_fact_orders")

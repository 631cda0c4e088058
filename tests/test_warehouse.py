"""Publishing jobs: round trips, reruns, skip-if-empty, merges, the
incremental load and JDBC staging."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake import schemas, sources
from orderlake.plans import warehouse
from orderlake.plans.oracle import oracle_query
from orderlake.sinks.tables import publish
from tests.compare import assert_same_rows, duck_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_round_trip_keeps_every_value(spark, odd_dir, scratch_dir):
    fact = warehouse.fact(spark, odd_dir)
    back = warehouse.reload_fact_csv(spark, odd_dir, csv_dir=os.path.join(scratch_dir, "csv"))
    assert back.schema == schemas.FACT_ORDERS
    expected = [tuple(None if v == "" else v for v in r) for r in rows(fact)]
    assert_same_rows(rows(back), expected)


def test_publish_skips_empty_tables_and_keeps_old_contents(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    publish({"keep_me": df}, "skip_db")
    report = {r.table: r.status for r in publish({"keep_me": df.limit(0), "none": None}, "skip_db").collect()}
    assert report == {"keep_me": "skipped_empty", "none": "skipped_empty"}
    assert spark.table("skip_db.keep_me").count() == 1


def test_stage_raw_tables_over_jdbc(spark, small_dir):
    url = "jdbc:derby:memory:orderlake_stage;create=true"
    report = {r.table: r.rows for r in warehouse.stage_raw_tables(spark, small_dir, jdbc_url=url).collect()}
    from orderlake.sinks.jdbc import read_jdbc_table

    back = read_jdbc_table(spark, url, "returns_raw")
    assert back.count() == report["returns_raw"]


def test_current_order_lines_merge_is_idempotent(spark, small_dir):
    warehouse.current_order_lines(spark, small_dir, "merge_db")
    warehouse.current_order_lines(spark, small_dir, "merge_db")
    stored = spark.table("merge_db.current_order_lines").drop("row_block")
    assert_same_rows(rows(stored), duck_rows(small_dir, oracle_query("current_order_lines")))


def test_analytical_views_keep_one_row_per_line(spark, odd_dir):
    view = warehouse.analytical_views(spark, odd_dir, "views_db")
    lines = warehouse.current(spark, odd_dir)
    assert view.count() == lines.count()
    cols = ["row_id", "product_id", "product_name", "category", "sub_category", "customer_id",
            "customer_name", "segment", "city", "state", "country"]
    mismatched = (view.select(*cols).exceptAll(lines.select(*cols)).count())
    assert mismatched == 0
    kpi = spark.table("views_db.v_kpi_summary").first()
    assert kpi.total_orders == lines.count()


def test_catalog_upsert_keeps_newest_fetch_when_older_lands_later(spark):
    import datetime as dt

    from orderlake.operators import catalog as cat
    from orderlake.plans.catalog import merge_catalog_history, upsert_latest_catalog

    # Made-up catalog responses for one product fetched three times.
    def payload(pid, day, price):
        body = f'[{{"id": 7, "title": "Lamp", "price": {price}, "rating": {{"rate": 4.0, "count": 3}}}}]'
        return (pid, "u1", dt.datetime(2024, 1, day), 200, body)

    newer = spark.createDataFrame([payload(2, 10, 12.0)], schemas.CATALOG_PAYLOADS)
    older = spark.createDataFrame([payload(1, 5, 10.0)], schemas.CATALOG_PAYLOADS)
    newest = spark.createDataFrame([payload(3, 20, 10.0)], schemas.CATALOG_PAYLOADS)
    upsert_latest_catalog(cat.catalog_items(newer), "upsert_db")
    row = upsert_latest_catalog(cat.catalog_items(older), "upsert_db").first()
    assert (row.price, row.first_seen.day, row.last_seen.day) == (12.0, 5, 10)

    every = cat.catalog_items(newer.unionByName(older).unionByName(newest))
    merge_catalog_history(cat.catalog_items(newer.unionByName(older)), cat.catalog_items(newer.unionByName(older)),
                          "upsert_db")
    history = merge_catalog_history(cat.catalog_items(newest), every, "upsert_db").orderBy("valid_from").collect()
    assert [(r.price, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current) for r in history] == [
        (10.0, 5, 10, False), (12.0, 10, 20, False), (10.0, 20, None, True)]


def test_customer_history_merge_replaces_only_touched_customers(spark, small_dir):
    from orderlake.plans.analytics import merge_customer_history

    lines = warehouse.current(spark, small_dir)
    first = lines.where(F.col("customer_id") < "M")
    merge_customer_history(first, first, "hist_db")
    merged = merge_customer_history(lines, lines, "hist_db")
    assert_same_rows(rows(merged), duck_rows(small_dir, oracle_query("customer_history")))


def test_tables_outlive_the_catalog_that_created_them(spark):
    from orderlake.sinks.tables import merge_by_key, save_table, table_exists

    df = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id bigint, v string, block int")
    save_table(df, "kept", "survive_db", partition_by=["block"])
    # An in-memory catalog forgets tables when its session ends; the files stay.
    spark.sql("DROP TABLE survive_db.kept")
    assert table_exists(spark, "survive_db", "kept")
    assert sorted(tuple(r) for r in spark.table("survive_db.kept").select("id", "v").collect()) == [(1, "a"), (2, "b")]
    save_table(df.limit(1), "kept", "survive_db", partition_by=["block"])
    assert spark.table("survive_db.kept").count() == 1
    newer = spark.createDataFrame([(1, "c", 9)], "id bigint, v string, version int")
    merge_by_key(spark.createDataFrame([(1, "a", 1), (3, "z", 1)], "id bigint, v string, version int"),
                 "merged", ["id"], [F.col("version").desc()], database="survive_db")
    spark.sql("DROP TABLE survive_db.merged")
    merge_by_key(newer, "merged", ["id"], [F.col("version").desc()], database="survive_db")
    assert sorted(tuple(r) for r in spark.table("survive_db.merged").collect()) == [(1, "c", 9), (3, "z", 1)]


def test_whole_lines_are_current_and_mostly_stay_in_place(spark, odd_dir):
    from orderlake import sources
    from orderlake.operators.current import whole_current_lines

    whole = whole_current_lines(sources.order_lines(spark, odd_dir))
    assert_same_rows(rows(whole), rows(warehouse.current(spark, odd_dir)))
    once = whole._jdf.queryExecution().optimizedPlan().children().head()
    assert "Window" not in once.toString() and "Join" in once.toString()

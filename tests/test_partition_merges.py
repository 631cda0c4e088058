"""Merges replace only the partitions they touch, and survive a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import sources
from orderlake.operators import catalog as cat
from orderlake.operators import history
from orderlake.operators.current import current_lines
from orderlake.plans import analytics, catalog, warehouse
from orderlake.sinks import tables
from tests.compare import assert_same_rows

IDS_IN_BLOCK = 10


def values(df):
    return {r.id: r.value for r in df.select("id", "value").collect()}


def merge(rows, table):
    tables.merge_by_key(rows, table, ["id"], [F.desc("version")], "blocks_db", "block",
                        F.floor(F.col("id") / IDS_IN_BLOCK).cast("bigint"))


def versions(spark, ids, value, version):
    return spark.createDataFrame([(i, value, version) for i in ids], "id bigint, value string, version bigint")


def test_merge_by_key_keeps_untouched_blocks(spark):
    merge(versions(spark, range(40), "old", 1), "merged")
    merge(versions(spark, [12], "new", 2), "merged")
    merge(versions(spark, [55], "added", 1), "merged")
    assert values(spark.table("blocks_db.merged")) == {**dict.fromkeys(range(40), "old"), 12: "new", 55: "added"}


def test_replace_key_groups_keeps_other_keys(spark):
    tables.replace_key_groups(versions(spark, range(20), "old", 1), "grouped", ["id"], "blocks_db", buckets=8)
    tables.replace_key_groups(versions(spark, [3], "new", 2), "grouped", ["id"], "blocks_db", buckets=8)
    assert values(spark.table("blocks_db.grouped")) == {**dict.fromkeys(range(20), "old"), 3: "new"}


def test_a_stopped_replacement_is_finished_by_the_next_job(spark, monkeypatch):
    merge(versions(spark, range(40), "old", 1), "stopped")
    with monkeypatch.context() as m:
        m.setattr(tables, "_put_in_place", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            merge(versions(spark, [12], "new", 2), "stopped")
    merge(versions(spark, [31], "newer", 3), "stopped")
    assert values(spark.table("blocks_db.stopped")) == {**dict.fromkeys(range(40), "old"), 12: "new", 31: "newer"}


def test_views_survive_jobs_that_replace_the_dimensions(spark, small_dir):
    views = warehouse.analytical_views(spark, small_dir, "views_db")
    warehouse.surrogate_keys(spark, small_dir, "views_db")
    warehouse.build_star_schema(spark, small_dir, "views_db")
    assert views.count() == warehouse.current(spark, small_dir).count()


def test_a_line_moved_to_another_customer_leaves_the_old_history(spark, small_dir):
    landed = sources.order_lines(spark, small_dir)
    analytics.merge_customer_history(landed, landed, "moved_db")
    once = landed.where("customer_id is not null and order_date is not null").groupBy("customer_id") \
                 .agg(F.count_distinct("row_id").alias("n"), F.min("row_id").alias("row_id")).orderBy("n", "customer_id").first()
    # A made-up correction gives all lines of one customer to a new one.
    moved = (landed.where(F.col("customer_id") == once.customer_id)
                   .withColumns({"customer_id": F.lit("moved"), "loaded_at": F.lit("2030-01-01").cast("timestamp_ntz")}))
    after = landed.unionByName(moved)
    got = analytics.merge_customer_history(moved, after, "moved_db")
    full = history.customer_history(current_lines(after))
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()
    assert got.where(F.col("customer_id") == once.customer_id).isEmpty()


def test_a_partition_left_without_rows_is_emptied(spark):
    rows = versions(spark, range(6), "old", 1)
    tables.replace_key_groups(rows, "emptied", ["id"], "blocks_db", buckets=64)
    tables.replace_key_groups(rows.where("id = 3"), "emptied", ["id"], "blocks_db", buckets=64,
                              replaced=rows.where("id in (2, 3)").select("id"))
    assert values(spark.table("blocks_db.emptied")) == dict.fromkeys([0, 1, 3, 4, 5], "old")


def test_catalog_history_by_day_equals_a_full_build(spark, small_dir):
    payloads = sources.catalog_payloads(spark, small_dir)
    days = payloads.select(F.to_date("fetched_at")).distinct().count()
    assert catalog.merge_fetches(payloads, "history_db") == days
    assert catalog.merge_fetches(payloads, "history_db") == 0
    full = cat.catalog_history(cat.catalog_items(payloads))
    # Merging fetches again, here all at once, gives the same versions.
    again = cat.extend_history(spark.table("history_db.catalog_versions"), cat.catalog_items(payloads))
    for got in (spark.table("history_db.catalog_versions"), again):
        got = got.select(*full.columns)
        assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()


def test_a_late_catalog_fetch_splits_a_stored_version(spark):
    def fetches(*rows):
        return spark.createDataFrame(
            [(day, "page", f"2024-01-0{day} 10:00:00", 200, f'[{{"id": 1, "title": "{title}", "price": 2.5}}]')
             for day, title in rows], "payload_id bigint, source_url string, fetched_at string, http_status int, body string",
        ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))

    on_time = fetches((1, "A"), (3, "A"), (4, "A"))
    landed = on_time.unionByName(fetches((2, "B"), (5, "A")))
    for payloads in (on_time, landed):
        catalog.merge_fetches(payloads, "late_db", by_day=False, buckets=1)
    got = spark.table("late_db.catalog_versions").orderBy("valid_from").collect()
    assert [(r.title, r.valid_from.day, r.is_current) for r in got] == [("A", 1, False), ("B", 2, False), ("A", 3, True)]


@pytest.fixture()
def no_automatic_broadcast(spark):
    """As with large tables: only what a job marks is sent to every executor."""
    with_default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_default)


def test_rows_of_a_touched_partition_stay_in_their_tasks(spark, no_automatic_broadcast):
    stored = spark.createDataFrame([(i, i % 3) for i in range(30)], "id bigint, block bigint")
    touched = tables.touched_partitions(stored, stored.where("block = 1"), "block")
    assert {r.id for r in touched.collect()} == set(range(1, 30, 3))
    assert "SortMergeJoin" not in touched._jdf.queryExecution().toString()


def test_the_monthly_fact_is_dealt_to_months_before_catalog_texts_join(spark, small_dir, monkeypatch):
    plans, write = [], warehouse.overwrite_table
    monkeypatch.setattr(warehouse, "overwrite_table", lambda df, *args, **options: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, *args, **options)))
    published = warehouse.fact_orders_by_month(spark, small_dir, "months_first")
    assert plans[0].index("Join LeftOuter") < plans[0].index("RebalancePartitions")
    assert_same_rows([tuple(r) for r in published.drop("order_month").collect()],
                     [tuple(r) for r in warehouse.fact(spark, small_dir).collect()])

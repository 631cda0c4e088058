"""Edge cases on small rows built here: times of day, bucket edges, repeated
and null keys, re-deliveries, malformed catalog responses and empty input.
All names, ids and texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.columns import (
    format_currency,
    lead_time_days,
    normalize_columns,
    order_size_bucket,
    parse_timestamps,
    surrogate_key,
)
from orderlake.operators import catalog as cat
from orderlake.operators import metrics
from orderlake.operators.current import current_lines
from orderlake.operators.enrich import join_catalog, join_returns

T0 = dt.datetime(2024, 1, 1)


def line(row_id, order_id="O1", order_date=T0, ship_date=T0, customer_name="Ada", sales=10.0,
         product_name="Desk", state="North", loaded_at=T0, **extra):
    base = {f.name: None for f in schemas.ORDER_LINES.fields}
    base.update(row_id=row_id, order_id=order_id, order_date=order_date, ship_date=ship_date,
                customer_name=customer_name, sales=sales, product_name=product_name, state=state,
                loaded_at=loaded_at, source_file="f.xlsx", **extra)
    return tuple(base[f.name] for f in schemas.ORDER_LINES.fields)


@pytest.fixture()
def lines(spark):
    def make(rows):
        return spark.createDataFrame(rows, schemas.ORDER_LINES)
    return make


def test_lead_time_floors_whole_days(spark):
    rows = [(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4)),
            (dt.datetime(2024, 1, 15, 23), dt.datetime(2024, 1, 16, 1)),
            (dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 1, 31, 11)),
            (dt.datetime(2024, 3, 1), None),
            (None, dt.datetime(2024, 3, 5)),
            (dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 27, 0, 0, 0, 1))]
    df = spark.createDataFrame(rows, "order_date timestamp_ntz, ship_date timestamp_ntz")
    got = [r[0] for r in df.select(lead_time_days()).collect()]
    assert got == [3, 0, -1, None, None, -3]


def test_size_buckets_are_closed_on_the_right(spark):
    values = [200.0, 200.01, 800.0, 800.01, 0.0, None, -10.0, 0.01]
    df = spark.createDataFrame([(v,) for v in values], "sales double")
    got = [r[0] for r in df.select(order_size_bucket()).collect()]
    assert got == ["Small", "Mid", "Mid", "High", None, None, None, "Small"]


def test_bucket_distribution_keeps_empty_buckets(spark, lines):
    df = lines([line(1, sales=5.0), line(2, sales=300.0), line(3, order_id=None, sales=50.0)])
    got = {r.bucket: r.orders for r in metrics.order_size_distribution(df).collect()}
    assert got == {"Small": 1, "Mid": 1, "High": 0}


def test_currency_rounds_half_to_even_with_separators(spark):
    df = spark.createDataFrame([(1234567.5,), (2.5,), (3.5,), (-1234.0,), (None,), (0.4,)], "v double")
    got = [r[0] for r in df.select(format_currency("v")).collect()]
    assert got == ["$1,234,568", "$2", "$4", "$-1,234", None, "$0"]


def test_current_lines_take_latest_delivery_and_drop_copies(spark, lines):
    later = dt.datetime(2024, 2, 1)
    df = lines([line(1, sales=10.0), line(1, sales=10.0), line(1, sales=12.0, loaded_at=later),
                line(2, sales=7.0), line(2, sales=7.0)])
    got = sorted((r.row_id, r.sales) for r in current_lines(df).collect())
    assert got == [(1, 12.0), (2, 7.0)]


def test_returns_join_keeps_fan_out_and_matches_null_keys(spark, lines):
    df = lines([line(1, order_id="O1"), line(2, order_id="O2"), line(3, order_id=None)])
    # Made-up return records: O1 twice, one with a null id, one for an order that does not exist.
    returns = spark.createDataFrame([("Yes", "O1", "EU"), ("Yes", "O1", "Unknown"), ("Yes", None, "EU"),
                                     ("Yes", "O9", "EU")], schemas.ORDER_RETURNS)
    got = sorted((r.row_id, r.returned) for r in join_returns(df, returns).collect())
    assert got == [(1, "Yes"), (1, "Yes"), (2, None), (3, "Yes")]


CATALOG_BODIES = [
    (1, "u1", T0, 200, '[{"id": 1, "title": "Desk", "category": "office", "rating": {"rate": 3.9, "count": 120}},'
                       ' {"id": 2, "title": "Lamp", "rating": {"rate": 4.5}},'
                       ' {"id": 3, "title": "Phone", "rating": 5},'
                       ' {"id": 4, "title": "Sofa", "rating": null},'
                       ' {"id": 5, "title": "Chair"}]'),
    (2, "u2", T0, 429, '{"error": "rate limited"}'),
    (3, "u3", T0, 200, '[{"id": 6, "title": "Cut'),
    (4, "u4", T0, 200, '{"error": "server"}'),
    (5, "u5", T0, 200, "[]"),
    (6, "u6", T0, 200, None),
    (7, "u7", T0, 200, "<html>oops</html>"),
    (8, "u8", T0, 502, ""),
]


def test_catalog_parsing_flattens_rating_and_rejects_bad_payloads(spark):
    payloads = spark.createDataFrame(CATALOG_BODIES, schemas.CATALOG_PAYLOADS)
    items = {r.id: (r.title, r.rating_rate, r.rating_count) for r in cat.catalog_items(payloads).collect()}
    assert items == {1: ("Desk", 3.9, 120), 2: ("Lamp", 4.5, None), 3: ("Phone", None, None),
                     4: ("Sofa", None, None), 5: ("Chair", None, None)}
    rejected = {r.payload_id: r.reason for r in cat.rejected_payloads(payloads).collect()}
    assert rejected == {2: "status", 3: "parse", 4: "parse", 6: "parse", 7: "parse", 8: "status"}


def test_catalog_join_is_exact_and_keeps_both_categories(spark, lines):
    payloads = spark.createDataFrame(CATALOG_BODIES[:1], schemas.CATALOG_PAYLOADS)
    df = lines([line(1, product_name="Desk", category="Furniture"), line(2, product_name="desk"),
                line(3, product_name="Desk ")])
    out = join_catalog(df, cat.catalog_items(payloads)).orderBy("row_id").collect()
    assert [(r.row_id, r.id, r.category, r.category_api) for r in out] == [
        (1, 1, "Furniture", "office"), (2, None, None, None), (3, None, None, None)]


def test_kpis_on_no_rows(spark, lines):
    got = metrics.kpis(lines([])).first()
    assert tuple(got) == (0, 0.0, None, 0)


def test_date_filter_excludes_later_times_on_end_day(spark, lines):
    df = lines([line(1, order_date=dt.datetime(2024, 1, 31)), line(2, order_date=dt.datetime(2024, 1, 31, 9)),
                line(3, order_date=None), line(4, order_date=dt.datetime(2024, 1, 1))])
    kept = sorted(r.row_id for r in metrics.filter_orders(df, "2024-01-01", "2024-01-31").collect())
    assert kept == [1, 4]
    whole = sorted(r.row_id for r in metrics.filter_orders(df, "2024-01-01", "2024-01-31",
                                                             whole_end_day=True).collect())
    assert whole == [1, 2, 4]


def test_top_k_breaks_ties_by_key(spark, lines):
    df = lines([line(1, state="B", sales=5.0), line(2, state="A", sales=5.0), line(3, state="C", sales=9.0),
                line(4, state=None, sales=100.0)])
    got = [(r.state, r.revenue) for r in metrics.top_states(df, 2).collect()]
    assert got == [("C", 9.0), ("A", 5.0)]


def test_surrogate_keys_tell_null_empty_and_case_apart(spark):
    rows = [("a", None), ("a", ""), ("A", None), ("a", None), ("a|", "b"), ("a", "|b")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[3]
    assert len({keys[0], keys[1], keys[2], keys[4], keys[5]}) == 5


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `order_id` int")
    with pytest.raises(ValueError):
        normalize_columns(df)
    renamed = normalize_columns(spark.createDataFrame([(1,)], "` Order Date ` int"))
    assert renamed.columns == ["order_date"]


def test_revenue_share_of_top_five_sums_to_one(spark, lines):
    df = lines([line(i, state=s, sales=v) for i, (s, v) in
                enumerate([("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 4.0), ("E", 5.0), ("F", 0.5)])])
    shares = metrics.revenue_share_top_states(df, 5).collect()
    assert [r.state for r in shares] == ["E", "D", "C", "B", "A"]
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12


def test_trend_revenue_adds_up_to_kpi(spark, small_dir):
    from orderlake.plans import reports

    trend = reports.trend_yearly(spark, small_dir).agg(F.sum("revenue")).first()[0]
    dated = metrics.kpis(reports.current(spark, small_dir).where(F.col("order_date").isNotNull())).first()
    assert abs(trend - dated.total_revenue) < 1e-6


def test_parse_timestamps_keeps_missing_and_time_of_day(spark):
    df = spark.createDataFrame([("2024-01-15 23:00:00",), ("2024-01-16T01:30:00.000001",), (None,), ("",)],
                               "order_date string")
    got = [r[0] for r in parse_timestamps(df, ["order_date"]).collect()]
    assert got == [dt.datetime(2024, 1, 15, 23), dt.datetime(2024, 1, 16, 1, 30, 0, 1), None, None]
    custom = spark.createDataFrame([("15/01/2024 08:05",)], "d string")
    assert parse_timestamps(custom, ["d"], "dd/MM/yyyy HH:mm").first()[0] == dt.datetime(2024, 1, 15, 8, 5)


def test_catalog_join_suffixes_are_configurable(spark, lines):
    payloads = spark.createDataFrame(CATALOG_BODIES[:1], schemas.CATALOG_PAYLOADS)
    df = lines([line(1, product_name="Desk", category="Furniture")])
    out = join_catalog(df, cat.catalog_items(payloads), suffixes=("_x", "_y")).first()
    assert (out.category_x, out.category_y) == ("Furniture", "office")


def test_kpi_cube_expands_groups_instead_of_customers(spark):
    lines = spark.createDataFrame(
        [(month, category, segment, customer, float(nth))
         for nth, (month, category, segment, customer) in enumerate(itertools.product(
             [1, 2, None], ["A", None], ["X", "Y"], ["Ann", "Bob", None])) if nth % 4],
        "month int, category string, segment string, customer_name string, sales double")
    lines = lines.withColumn("order_date", F.expr("make_timestamp_ntz(2024, month, 5, 0, 0, 0)"))
    cube = metrics.kpi_cube(lines)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("customer_name" in line for line in expanded)
    wanted, rows = {}, lines.collect()
    for size in range(4):
        for level in itertools.combinations(["month", "category", "segment"], size):
            for r in rows:
                key = ("+".join(level) or "total", *[r[d] if d in level else None for d in ["month", "category", "segment"]])
                wanted.setdefault(key, []).append(r)
    found = {(r.level, r.month and r.month.month, r.category, r.segment): (r.total_orders, r.total_revenue, r.unique_customers)
             for r in cube.collect()}
    assert found == {key: (len(group), sum(r.sales for r in group), len({r.customer_name for r in group} - {None}))
                     for key, group in wanted.items()}

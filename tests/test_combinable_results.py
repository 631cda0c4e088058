"""Reports that add up stored results give what a direct computation gives.

All rows that are not read from the landed tables are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlake.operators import day_ranges, frequent_customers, metrics, natural_breaks, waiting_times
from orderlake.operators.month_ranges import selection_kpis
from orderlake.operators.similar_names import similar_texts
from orderlake.plans import planning, ranges
from orderlake.plans.common import current


def test_any_selection_equals_a_direct_count(spark, odd_dir):
    results, lines = ranges.store_monthly_results(spark, odd_dir, "stored_months"), current(spark, odd_dir).cache()
    rng = random.Random(1)
    for first, last, categories, segments in [(None, None, None, None)] + [
            (dt.date(rng.randint(2019, 2021), rng.randint(1, 12), 1), dt.date(rng.randint(2021, 2024), rng.randint(1, 12), 1),
             rng.choice([None, ["Furnishings", "Kitchen"]]), rng.choice([None, ["Corporate"], []])) for _ in range(6)]:
        found = selection_kpis(results, first, last, categories, segments).first()
        direct = lines.where("order_date IS NOT NULL")
        if first:
            direct = direct.where((F.trunc("order_date", "month") >= F.lit(first)) & (F.trunc("order_date", "month") <= F.lit(last)))
        expected = metrics.kpis(metrics.filter_orders(direct, categories=categories, segments=segments)).first()
        assert found["unique_customers"] == expected["unique_customers"]
        assert found["total_orders"] == expected["total_orders"]
        assert abs(found["total_revenue"] - expected["total_revenue"]) < 1e-4


def test_ranges_split_into_few_blocks(spark):
    rng = random.Random(2)
    pairs = [tuple(sorted((rng.randint(-50, 3000), rng.randint(-50, 3000)))) for _ in range(200)] + [(5, 5), (0, 2047)]
    split = spark.createDataFrame(pairs, "first bigint, last bigint").withColumn(
        "blocks", day_ranges.blocks_between(F.col("first"), F.col("last")))
    for r in split.collect():
        numbers = [n for b in r.blocks for n in range(b.block << b.size, b.block + 1 << b.size)]
        assert sorted(numbers) == list(range(r.first, r.last + 1))
        assert max(Counter(b.size for b in r.blocks).values()) <= 2


def made_up_lines(spark, rows):
    return spark.createDataFrame(rows, "order_date timestamp_ntz, order_id string, customer_name string")


def test_frequent_customers_stay_within_the_stated_error(spark):
    rng = random.Random(3)
    rows = [(dt.datetime(2023, rng.randint(1, 7), 3), "o", f"c{int(rng.paretovariate(0.7))}") for _ in range(20_000)]
    rows += [(None, "o", "c1"), (dt.datetime(2023, 2, 1), None, "c1"), (dt.datetime(2023, 2, 1), "o", None)]
    summaries = frequent_customers.summarize_months(made_up_lines(spark, rows), max_error=0.01)
    assert max(r["count"] for r in summaries.groupBy("size", "block").count().collect()) <= 107
    listed = defaultdict(dict)
    for r in frequent_customers.top_of_every_range(summaries).collect():
        listed[r.first_month.month, r.last_month.month][r.customer_name] = r.est_orders
    assert len(listed) == 28
    for (first, last), names in listed.items():
        exact = Counter(c for day, o, c in rows if day and o and c and first <= day.month <= last)
        allowed = 0.01 * exact.total()
        assert len(names) == 7 and all(exact[c] - allowed <= n <= exact[c] for c, n in names.items())
        assert max(n for c, n in exact.items() if c not in names) <= min(exact[c] for c in names) + allowed
    assert frequent_customers.top_of_every_range(frequent_customers.summarize_months(made_up_lines(spark, []))).count() == 0


def squared_error(values, edges):
    ranges_ = [[v for v in values if low < v <= high] for low, high in zip([0, *edges], edges)]
    return sum(np.var(r) * len(r) for r in ranges_)


def test_natural_breaks_equal_trying_all_edges(spark):
    rng = random.Random(4)
    for values in ([1.0, 2.0, 3.0], [5.0, 5.0, 5.1, 90.0, 91.0, 400.0], [round(rng.lognormvariate(4, 1), 2) for _ in range(60)]):
        df = spark.createDataFrame([(v,) for v in [*values, None, 0.0, -5.0]], "sales double")
        rows = {r.order_type: r for r in natural_breaks.order_size_breaks(df).collect()}
        edges = [rows[name].upper for name in natural_breaks.LABELS]
        different = sorted(set(values))
        best = min(squared_error(values, [a, b, different[-1]]) for i, a in enumerate(different[:-2]) for b in different[i + 1:-1])
        assert abs(squared_error(values, edges) - best) <= 1e-6 * best + 1e-9
        assert sum(r.lines for r in rows.values()) == len(values) and edges[-1] == different[-1]
    assert natural_breaks.order_size_breaks(spark.createDataFrame([(1.0,), (2.0,)], "sales double")).count() == 0


def test_a_coarse_histogram_stays_close_to_the_best_breaks(spark, small_dir):
    values = sorted(r.sales for r in current(spark, small_dir).where("sales > 0").select("sales").collect())
    df = spark.createDataFrame([(v,) for v in values], "sales double")
    coarse, fine = (natural_breaks.amount_histogram(df, "sales", bins).toPandas().sort_values("upper") for bins in (500, 10**6))
    errors = [squared_error(values, natural_breaks.best_breaks(
        *(h[c].to_numpy(float) for c in ("upper", "lines", "total", "squares")), 3)) for h in (coarse, fine)]
    assert len(coarse) < len(fine) and errors[1] <= errors[0] <= 1.01 * errors[1]
    assert planning.order_size_natural_breaks(spark, small_dir).count() == 3


def test_similar_names_of_odd_texts(spark):
    names = spark.createDataFrame([(n,) for n in ["Red  oak TABLE", "table red oak", "oak", None, "", "  ", "a b c d"]], "name string")
    titles = spark.createDataFrame([(t,) for t in ["Oak table, red", "red oak table", "a b c d e f", "a b c d e f g", None, " "]], "title string")
    found = {(r.name, r.title): round(r.similarity, 3) for r in similar_texts(names, "name", titles, "title").collect()}
    assert found == {("Red  oak TABLE", "red oak table"): 1.0, ("table red oak", "red oak table"): 1.0, ("a b c d", "a b c d e f"): 0.667}


def test_open_lines_count_as_waiting(spark):
    start = dt.datetime(2024, 1, 1)

    def line(days, shipped):
        end = start + dt.timedelta(days=days)
        return "A", start, end if shipped else None, end

    rows = [line(1, True), line(2, False), line(3, True), line(3, True), line(9, False), line(-1, True)]
    df = spark.createDataFrame(rows, "segment string, order_date timestamp_ntz, ship_date timestamp_ntz, loaded_at timestamp_ntz")
    share = {r.days: r.waiting_share for r in waiting_times.still_waiting(df).collect()}
    assert share == {1: 0.8, 2: 0.8, 3: round(0.8 / 3, 9), 9: round(0.8 / 3, 9)}
    assert tuple(waiting_times.lead_time_quantiles(df).first()) == ("A", 5, 2, 3, None)


def rows_scanned(df) -> int:
    """Rows that the scan hands on: those of the row groups that it could not skip."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))

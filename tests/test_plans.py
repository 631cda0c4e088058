"""Physical plans: pruned scans, pushed filters, map-side top-k and no
Python in the reports' hot path."""

from __future__ import annotations

import os

from orderlake.operators import metrics
from orderlake.plans import analytics, reports, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_lines_drop_copies_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.trend_monthly(spark, small_dir))
    partial = plan.index("WindowGroupLimit [row_id")
    assert "Partial" in plan[partial:partial + 200] or plan.count("WindowGroupLimit") >= 2
    assert "Exchange hashpartitioning(row_id" in plan


def test_reports_read_only_their_columns(spark, small_dir):
    plan = plan_of(reports.trend_monthly(spark, small_dir))
    schema = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert schema == "ReadSchema: struct<row_id:bigint,order_id:string,order_date:timestamp_ntz,sales:double,loaded_at:timestamp_ntz"


def test_date_filter_reaches_the_scan_of_a_published_fact(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    warehouse.fact(spark, small_dir).write.parquet(path)
    filtered = metrics.filter_orders(spark.read.parquet(path), "2021-01-01", "2021-12-31")
    plan = plan_of(metrics.kpis(filtered))
    pushed = plan[plan.index("PushedFilters:"):].split("]")[0]
    assert "GreaterThanOrEqual(order_date" in pushed and "LessThanOrEqual(order_da" in pushed


def test_rankings_use_a_map_side_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(reports.top_states(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_of(reports.top_customers(spark, small_dir))


def test_rank_in_state_limits_groups_before_the_shuffle(spark, small_dir):
    plan = plan_of(analytics.customer_rank_in_state(spark, small_dir))
    assert "WindowGroupLimit [state" in plan


def test_reports_run_without_python_workers(spark, small_dir):
    for job in (reports.kpi_summary, reports.trend_daily, reports.category_distribution,
                analytics.order_summary, analytics.cohort_retention, warehouse.fact):
        plan = plan_of(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan, job.__name__


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from orderlake import sources
    from orderlake.operators.current import current_lines

    lines = sources.order_lines(spark, small_dir)
    one = metrics.kpis(current_lines(lines.repartition(1))).first()
    many = metrics.kpis(current_lines(lines.repartition(13, "customer_id"))).first()
    assert one.total_orders == many.total_orders and one.unique_customers == many.unique_customers
    assert abs(one.total_revenue - many.total_revenue) < 1e-6


def test_catalog_broadcast_is_left_to_adaptive_execution(spark, small_dir):
    joined = warehouse.fact(spark, small_dir)
    assert "ResolvedHint" not in joined._jdf.queryExecution().analyzed().toString()


def test_customer_history_never_windows_over_a_whole_customer_of_lines(spark, small_dir):
    from orderlake.operators.history import customer_history
    from orderlake.plans.common import current

    plan = plan_of(customer_history(current(spark, small_dir)))
    # Line-level windows are partitioned by customer and day; the per-customer
    # window runs over the day-level aggregate only.
    assert "hashpartitioning(customer_id#" in plan
    line_windows = [part for part in plan.split("Window [") if "_local_changes" in part.split("]")[0]]
    assert line_windows and all("_day" in part.split("\n")[0] for part in line_windows)

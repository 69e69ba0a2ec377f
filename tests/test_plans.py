"""Physical-plan properties: pushdown, pruning, partitioned windows, no Python in hot paths."""

from ordermart.operators.facts import fact_profitability, fact_sales
from ordermart.operators.dimensions import dim_customers, dim_products
from ordermart.operators.revenue import category_rollup, geography_rollup, monthly_region_revenue, profitability_cube
from ordermart.operators.customers import top_customers_per_segment
from ordermart.plans.gold import cleaned_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(monthly_region_revenue(cleaned_lines(spark, data_dir)))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "product_name" not in schema and "customer_name" not in schema
    assert "PushedFilters: [IsNotNull(order_id)" in plan


def test_running_revenue_needs_no_single_task_and_no_python(spark, data_dir):
    silver = cleaned_lines(spark, data_dir)
    plan = plan_of(fact_profitability(fact_sales(silver, dim_customers(silver), dim_products(silver))))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = plan_of(top_customers_per_segment(cleaned_lines(spark, data_dir)))
    assert "WindowGroupLimit" in plan


def test_profitability_reads_the_facts_once(spark, data_dir):
    plan = plan_of(fact_profitability(cleaned_lines(spark, data_dir)))
    assert plan.count("FileScan parquet") == 1


def test_subtotals_copy_grouped_rows_and_not_lines(spark, data_dir):
    for report in (category_rollup, profitability_cube, geography_rollup):
        plan = plan_of(report(cleaned_lines(spark, data_dir)))
        below = plan[plan.rindex("Expand"):]
        assert "Exchange hashpartitioning" in below and "HashAggregate" in below

"""Physical plans keep the properties the reports rely on at scale."""

import re

import pytest

from tillroll.functions.exprs import scoped
from tillroll.operators import customers, maintenance, products
from tillroll.plans import reports
from tillroll.sources.tables import load_tables

REPORTS = sorted(n[: -len("_report")] for n in dir(reports) if n.endswith("_report"))
TOP_K = ["top_products", "top_stock_value", "leading_products", "top_spenders", "top_customers"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf_small):
    return {name: plan_of(getattr(reports, f"{name}_report")(spark, sf_small)) for name in REPORTS}


def test_reports_run_without_python_or_cross_products(plans):
    for name, plan in plans.items():
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def unpartitioned_windows(plan: str) -> list[tuple[str, str]]:
    """Window nodes without partition keys, each with the plan lines below it.

    A partitioned window prints its partition keys first inside
    ``windowspecdefinition``; an unpartitioned one starts with a sort key."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        m = re.search(r"Window \[.*?windowspecdefinition\(([^,]*)", line)
        if m and (" ASC" in m.group(1) or " DESC" in m.group(1)):
            found.append((line, "\n".join(lines[i + 1: i + 8])))
    return found


def test_unpartitioned_windows_only_run_over_small_tables(plans):
    seen = 0
    for name, plan in plans.items():
        for line, below in unpartitioned_windows(plan):
            seen += 1
            assert "__slice_rows" in line or "TakeOrderedAndProject" in below, (name, line)
    assert seen > 0


def test_top_k_is_limited_before_the_shuffle(plans):
    for name in TOP_K:
        assert "WindowGroupLimit" in plans[name], name


def test_date_bounds_reach_the_scan(plans):
    for name, column in (("daily_trend", "timestamp"), ("monthly_expense_trend", "date")):
        pushed = re.findall(r"PushedFilters: \[([^\n]*)", plans[name])
        assert any(f"GreaterThanOrEqual({column}," in p and f"LessThan({column}," in p for p in pushed), name


def test_scans_read_only_needed_columns(plans):
    schema = re.findall(r"expenses\.parquet\][^\n]*ReadSchema: (struct<[^\n]*)", plans["expense_breakdown"])
    assert schema and "description" not in schema[0]


# How often each report reads the lines and the products: once for what it shows of them.
READS = {
    "top_products": (1, 1), "product_performance": (2, 1), "customer_profiles": (1, 1), "top_customers": (1, 1),
    "customer_directory": (1, 0), "last_product": (1, 0), "customer_segments": (1, 0), "marketing_kpis": (1, 1),
}


@pytest.mark.parametrize("name", READS)
def test_lines_and_products_are_read_no_more_than_needed(plans, name):
    tree = plans[name].split("+- == Initial Plan ==")[0]
    reads = tuple(len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", tree)) for table in ("invoice_lines", "products"))
    assert reads == READS[name]


def test_few_deleted_stores_leave_invoices_where_they_are(spark, sf_small):
    t = load_tables(spark, sf_small)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = maintenance.delete_stores(t, t.stores.where("id % 10 = 0"))["invoices"]
        assert "Exchange hashpartitioning" not in plan_of(left)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_store_figures_use_persisted_lines(spark, sf_small):
    t = load_tables(spark, sf_small)
    lines = products.priced_lines(t, scoped(t.invoices, t.merchants)).persist()
    try:
        assert "InMemoryTableScan" in plan_of(customers.marketing_kpis_by_store(t))
    finally:
        lines.unpersist()

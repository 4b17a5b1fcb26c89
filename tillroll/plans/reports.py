"""Report jobs: read the tables under ``root`` and return one report.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is computed until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exprs import scoped
from tillroll.operators import (
    approx, baskets, campaigns, customers, finance, identities, listings, products, reviews, scope,
)
from tillroll.session import run_dir
from tillroll.sources.snapshot import publish
from tillroll.sources.tables import load_tables, table_path


def budget_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.budget_summary(load_tables(spark, root))


def overview_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.overview_kpis(load_tables(spark, root))


def products_bought_together_report(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(load_tables(spark, root))


def unify_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return identities.unify_customers(load_tables(spark, root))


def reconcile_invoices_report(spark: SparkSession, root: str) -> DataFrame:
    return baskets.reconcile_invoices(load_tables(spark, root))


def customer_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.customer_retention(load_tables(spark, root))


def revenue_by_location_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.revenue_by_location(load_tables(spark, root))


def revenue_share_by_branch_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.revenue_share_by_branch(load_tables(spark, root))


def expense_breakdown_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.expense_breakdown(load_tables(spark, root))


def daily_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.daily_trend(load_tables(spark, root))


def monthly_expense_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.monthly_expense_trend(load_tables(spark, root))


def line_profit_report(spark: SparkSession, root: str) -> DataFrame:
    return products.line_profit(load_tables(spark, root))


def product_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return products.product_performance(load_tables(spark, root)).drop("first_line")


def top_products_report(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products(load_tables(spark, root))


def top_stock_value_report(spark: SparkSession, root: str) -> DataFrame:
    return products.top_stock_value(load_tables(spark, root))


def leading_products_report(spark: SparkSession, root: str) -> DataFrame:
    return products.leading_products(load_tables(spark, root))


def inventory_by_store_report(spark: SparkSession, root: str) -> DataFrame:
    return products.inventory_by_store(load_tables(spark, root))


def customer_profiles_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_profiles(load_tables(spark, root)).drop("first_id")


def marketing_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.marketing_kpis(load_tables(spark, root))


def marketing_kpis_by_store_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.marketing_kpis_by_store(load_tables(spark, root))


def customer_directory_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_directory(load_tables(spark, root))


def customer_campaigns_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_campaigns(load_tables(spark, root))


def top_spenders_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_spenders(load_tables(spark, root))


def top_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers(load_tables(spark, root))


def last_product_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.last_product(load_tables(spark, root))


def customer_segments_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(load_tables(spark, root))


def validate_promos_report(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.validate_promos(load_tables(spark, root))


def campaign_status_board_report(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_status_board(load_tables(spark, root))


def promo_catalog_report(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.promo_catalog(load_tables(spark, root))


def campaign_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_funnel(load_tables(spark, root))


def campaign_attribution_report(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_attribution(load_tables(spark, root))


def crm_backlog_report(spark: SparkSession, root: str) -> DataFrame:
    return reviews.crm_backlog(load_tables(spark, root)).select(
        "id", "user_id", "customer_name", "rating", "comment", "status", "location_id", "created_at", "rank"
    )


def escalation_list_report(spark: SparkSession, root: str) -> DataFrame:
    return reviews.escalation_list(load_tables(spark, root))


def tenant_scope_report(spark: SparkSession, root: str) -> DataFrame:
    return scope.tenant_scope(load_tables(spark, root))


def merchant_directory_report(spark: SparkSession, root: str) -> DataFrame:
    return listings.merchant_directory(load_tables(spark, root))


def staff_listing_report(spark: SparkSession, root: str) -> DataFrame:
    return listings.staff_listing(load_tables(spark, root))


def expense_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    return listings.expense_ledger(load_tables(spark, root))


def sales_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    return listings.sales_ledger(load_tables(spark, root))


def approx_distinct_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers(load_tables(spark, root))


def approx_order_value_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(load_tables(spark, root))


def approx_top_products_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(load_tables(spark, root))


# Report tables refreshed together every night, by name.
NIGHTLY = {
    "budget_summary": finance.budget_summary,
    "overview_kpis": finance.overview_kpis,
    "customer_retention": finance.customer_retention,
    "revenue_by_location": finance.revenue_by_location,
    "revenue_share_by_branch": finance.revenue_share_by_branch,
    "expense_breakdown": finance.expense_breakdown,
    "daily_trend": finance.daily_trend,
    "monthly_expense_trend": finance.monthly_expense_trend,
    "product_performance": lambda t: products.product_performance(t).drop("first_line"),
    "top_products": products.top_products,
    "top_stock_value": products.top_stock_value,
    "leading_products": products.leading_products,
    "customer_profiles": lambda t: customers.customer_profiles(t).drop("first_id"),
    "marketing_kpis": customers.marketing_kpis,
    "marketing_kpis_by_store": customers.marketing_kpis_by_store,
    "customer_directory": customers.customer_directory,
    "top_spenders": customers.top_spenders,
    "top_customers": customers.top_customers,
    "last_product": customers.last_product,
    "customer_segments": customers.customer_segments,
    "campaign_funnel": campaigns.campaign_funnel,
    "campaign_attribution": campaigns.campaign_attribution,
    "crm_backlog": reviews.crm_backlog,
}


def nightly_report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every per-merchant report table from the tables under ``root``
    and publish them together as one folder; returns table_name and rows.

    The priced invoice lines and their per-invoice roll-up feed a dozen of
    the reports, product sales and customer profiles two each; they are
    persisted for the run, so the largest table is joined and aggregated
    once instead of once per report. Spark substitutes
    the persisted data wherever a report's plan contains the same subplan,
    and recomputes lost blocks from lineage if an executor goes away.
    """
    t = load_tables(spark, root)
    lines = products.priced_lines(t, scoped(t.invoices, t.merchants))
    lines.persist(StorageLevel.MEMORY_AND_DISK)
    # Profiles are built from the lines, which therefore have to be persisted first.
    shared = [lines, customers.invoice_rollup(t), products.sales_by_product(t), customers.customer_profiles(t)]
    for df in shared[1:]:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = publish(spark, {name: build(t) for name, build in NIGHTLY.items()}, run_dir(spark, "nightly_reports"))
    finally:
        for df in shared:
            df.unpersist()
    parts = [
        spark.read.parquet(table_path(folder, name)).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        for name in NIGHTLY
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows")


def store_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope merchant's stores in id order."""
    return listings.listing(load_tables(spark, root), "stores").select(
        "id", "user_id", "name", "address", "phone", "email", "manager", "rank"
    )


def campaign_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope merchant's campaigns, most recently sent first."""
    return listings.listing(load_tables(spark, root), "campaigns").select(
        "id", "user_id", "name", "segment", "channel", "coupon_code", "discount_type", "discount_value",
        "recipients_count", "sent_at", "start_date", "end_date", "status", "rank"
    )


def marketing_segments_report(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles per marketing segment with each customer's last product."""
    return customers.marketing_segments(load_tables(spark, root)).select(
        "user_id", "segment", "customer_key", "name", "email", "phone", "total_spend", "total_qty",
        "total_profit", "purchases_count", "last_purchased", "last_product",
    )


def leading_products_by_store_report(spark: SparkSession, root: str) -> DataFrame:
    """Each store's ten best-selling products over its own invoices."""
    return products.leading_products(load_tables(spark, root), per_store=True)


def top_customers_by_store_report(spark: SparkSession, root: str) -> DataFrame:
    """Each store's ten customers with the highest spend over its own invoices."""
    return customers.top_customers(load_tables(spark, root), per_store=True)


def promo_catalog_items_report(spark: SparkSession, root: str) -> DataFrame:
    """The storefront catalogue of every valid campaign as one row per product."""
    return campaigns.promo_catalog_items(load_tables(spark, root))

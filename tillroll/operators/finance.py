"""Money reports: budget, dashboard header, revenue splits, expense series.

Facts are aggregated to one row per merchant (or per merchant and label/day)
before they meet the merchant list, so every join is against a table that is
already small, and partial aggregation keeps hot merchants off a single task.
Periods are deliberately mixed: the budget takes one month of payroll against
all-time revenue and expenses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    DEFAULT_AS_OF,
    ONLINE_LABEL,
    as_of_date,
    cents,
    div_half_even,
    email_key,
    from_units,
    in_scope,
    money,
    or_default,
    ratio_half_even,
    scoped,
    zero_money,
)
from tillroll.sources.tables import Tables


def within_days(ts, first_day, end_day):
    """``first_day <= ts < end_day`` as a plain range on the stored timestamp,
    so the bounds fold to constants and reach the Parquet scan."""
    return (ts >= first_day.cast("timestamp_ntz")) & (ts < end_day.cast("timestamp_ntz"))


def _sum_by_merchant(df: DataFrame, value: str, alias: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.sum(value).alias(alias))


def active_payroll(staff: DataFrame) -> DataFrame:
    """Monthly salary of staff whose status is exactly 'Active', per merchant."""
    active = staff.filter(F.col("status") == "Active")
    return _sum_by_merchant(active, "salary", "payroll_costs")


def _zero(c: str):
    return F.coalesce(F.col(c), zero_money()).cast("decimal(18,2)")


def budget_summary(t: Tables) -> DataFrame:
    """Revenue, active payroll, expenses, total spend and net profit per merchant."""
    scope = in_scope(t.merchants).select("user_id")
    revenue = _sum_by_merchant(t.invoices, "amount", "revenue")
    expenses = _sum_by_merchant(t.expenses, "amount", "operating_expenses")
    out = (
        scope.join(revenue, "user_id", "left")
        .join(active_payroll(t.staff), "user_id", "left")
        .join(expenses, "user_id", "left")
        .select("user_id", _zero("revenue").alias("revenue"), _zero("payroll_costs").alias("payroll_costs"),
                _zero("operating_expenses").alias("operating_expenses"))
    )
    return out.withColumn(
        "total_spend", money(F.col("payroll_costs") + F.col("operating_expenses"))
    ).withColumn("net_profit", money(F.col("revenue") - F.col("total_spend")))


def _retention_counts(invoices: DataFrame) -> DataFrame:
    per_customer = (
        invoices.select("user_id", email_key().alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("user_id", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
    )


def _retention_pct(repeat: str = "repeat_customers", customers: str = "customers"):
    pct = ratio_half_even(F.col(repeat) * 100, F.col(customers), 1, "decimal(4,1)")
    return F.coalesce(pct, F.lit(0).cast("decimal(4,1)"))


def customer_retention(t: Tables) -> DataFrame:
    """Share of e-mail-identified customers with at least two invoices, per merchant."""
    scope = in_scope(t.merchants).select("user_id")
    counts = _retention_counts(t.invoices)
    out = scope.join(counts, "user_id", "left").select(
        "user_id",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("repeat_customers", F.lit(0)).cast("bigint").alias("repeat_customers"),
    )
    return out.withColumn("retention_pct", _retention_pct())


def overview_kpis(t: Tables) -> DataFrame:
    """Dashboard header per merchant: money, stock, reviews and repeat-customer rate.

    Invoices are read once: grouped by merchant and e-mail key, then by
    merchant, which gives both the revenue and the repeat-customer counts."""
    scope = in_scope(t.merchants).select("user_id", "business_name", "industry", "email")
    by_key = t.invoices.groupBy("user_id", email_key().alias("key")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    sales = by_key.groupBy("user_id").agg(
        F.sum("amount").alias("revenue"),
        F.count("key").alias("customers"),
        F.count_if(F.col("key").isNotNull() & (F.col("n") >= 2)).alias("repeat_customers"),
    )
    expenses = _sum_by_merchant(t.expenses, "amount", "operating_expenses")
    stock = t.products.groupBy("user_id").agg(F.sum(F.coalesce("stock", F.lit(0))).alias("stock_count"))
    reviews = t.store_reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews_count"), F.sum("rating").alias("rating_sum")
    )
    out = (
        scope.join(sales, "user_id", "left")
        .join(active_payroll(t.staff), "user_id", "left")
        .join(expenses, "user_id", "left")
        .join(stock, "user_id", "left")
        .join(reviews, "user_id", "left")
    )
    spend = _zero("payroll_costs") + _zero("operating_expenses")
    n_reviews = F.coalesce("reviews_count", F.lit(0)).cast("bigint")
    avg = ratio_half_even(F.col("rating_sum"), n_reviews, 1, "decimal(3,1)")
    return out.select(
        "user_id", "business_name", "industry", "email",
        _zero("revenue").alias("revenue"),
        money(spend).alias("spend"),
        money(_zero("revenue") - spend).alias("profit"),
        F.coalesce("stock_count", F.lit(0)).cast("bigint").alias("stock_count"),
        n_reviews.alias("reviews_count"),
        F.coalesce(avg, F.lit(0).cast("decimal(3,1)")).alias("avg_rating"),
        _retention_pct().alias("retention"),
    )


def location_label():
    """The stored store label of an invoice, or 'Online' when it has none."""
    return or_default("location", ONLINE_LABEL)


def revenue_by_location(t: Tables) -> DataFrame:
    """Revenue per merchant and stored store label (labels compared exactly)."""
    inv = scoped(t.invoices, t.merchants)
    return inv.groupBy("user_id", location_label().alias("label")).agg(
        money(F.sum("amount")).alias("revenue")
    )


def revenue_share_by_branch(t: Tables) -> DataFrame:
    """Each label's revenue and its percentage of the merchant's total invoice amount."""
    by_label = revenue_by_location(t)
    totals = by_label.groupBy("user_id").agg(F.sum("revenue").alias("__total"))
    share = F.when(
        F.col("__total") != 0,
        F.col("revenue").cast("double") * 100.0 / F.col("__total").cast("double"),
    )
    return by_label.join(totals, "user_id").select("user_id", "label", "revenue", share.alias("share_pct"))


def expense_breakdown(t: Tables) -> DataFrame:
    """Spend per category as stored, with active payroll as the 'Payroll' category."""
    expenses = t.expenses.select("user_id", "category", "amount")
    payroll = (
        active_payroll(t.staff)
        .filter(F.col("payroll_costs") > 0)
        .select("user_id", F.lit("Payroll").alias("category"), F.col("payroll_costs").alias("amount"))
    )
    rows = scoped(expenses.unionByName(payroll), t.merchants)
    return rows.groupBy("user_id", "category").agg(money(F.sum("amount")).alias("amount"))


def daily_trend(t: Tables, as_of: str | datetime = DEFAULT_AS_OF, days: int = 6) -> DataFrame:
    """Zero-filled daily revenue and spend for the ``days`` days ending on ``as_of``.

    Spend is that day's expenses plus a thirtieth of the active monthly
    payroll, half-even to cents.
    """
    last = as_of_date(as_of)
    first = F.date_sub(last, days - 1)
    scope = in_scope(t.merchants).select("user_id")
    spine = scope.select("user_id", F.explode(F.sequence(first, last)).alias("day"))

    def daily(df: DataFrame, ts: str, alias: str) -> DataFrame:
        return (
            df.filter(within_days(F.col(ts), first, F.date_add(last, 1)))
            .groupBy("user_id", F.to_date(ts).alias("day"))
            .agg(F.sum("amount").alias(alias))
        )

    revenue = daily(t.invoices, "timestamp", "revenue")
    spent = daily(t.expenses, "date", "expense")
    payroll = active_payroll(t.staff)
    out = (
        spine.join(revenue, ["user_id", "day"], "left")
        .join(spent, ["user_id", "day"], "left")
        .join(payroll, "user_id", "left")
    )
    payroll_day = div_half_even(cents(_zero("payroll_costs")), F.lit(30))
    spend = from_units(cents(_zero("expense")) + payroll_day, 2, "decimal(18,2)")
    return out.select(
        "user_id", "day", F.date_format("day", "MMM dd").alias("label"),
        _zero("revenue").alias("revenue"), spend.alias("spend"),
    )


def monthly_expense_trend(t: Tables, as_of: str | datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Each of the last ``months`` calendar months: its expenses plus today's active payroll."""
    last = F.trunc(as_of_date(as_of), "month")
    first = F.add_months(last, -(months - 1))
    scope = in_scope(t.merchants).select("user_id")
    spine = scope.select(
        "user_id", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    )
    m = F.trunc(F.to_date("date"), "month")
    spent = (
        t.expenses.filter(within_days(F.col("date"), first, F.add_months(last, 1)))
        .groupBy("user_id", m.alias("month"))
        .agg(F.sum("amount").alias("expense"))
    )
    out = spine.join(spent, ["user_id", "month"], "left").join(active_payroll(t.staff), "user_id", "left")
    return out.select(
        "user_id", "month", F.date_format("month", "MMM yyyy").alias("label"),
        money(_zero("expense") + _zero("payroll_costs")).alias("spend"),
    )

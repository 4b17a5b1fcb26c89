"""Laws that tie operators together, on the sample and odd tables."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import checkout, finance, maintenance
from tillroll.sources.snapshot import overlay
from tillroll.sources.tables import load_tables


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_checkout_then_void_restores_stock(spark, request, where):
    t = load_tables(spark, request.getfixturevalue(where))
    judged, lines, remaining = checkout.judge_checkout(t)
    delta = checkout.book_checkout(t, judged, lines, remaining)
    booked = overlay(t, delta)
    taken = {r.product_id: r.taken for r in remaining.collect() if r.taken}
    sold = {r.product_id: r.q for r in delta["new_lines"].groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    assert taken == sold
    voided = maintenance.void_sales(booked, delta["new_invoices"].select("id"))
    before = {r.id: (r.stock or 0) for r in t.products.collect()}
    after = {r.id: (r.stock or 0) for r in voided["products"].collect()}
    assert after == before
    assert voided["invoices"].count() == t.invoices.count()


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_revenue_by_label_sums_to_revenue(spark, request, where):
    t = load_tables(spark, request.getfixturevalue(where))
    by_label = {}
    for r in finance.revenue_by_location(t).collect():
        by_label[r.user_id] = by_label.get(r.user_id, 0) + r.revenue
    budget = {r.user_id: r.revenue for r in finance.budget_summary(t).collect() if r.revenue != 0 or r.user_id in by_label}
    assert by_label == budget

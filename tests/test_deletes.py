"""Cascade deletes, erasure, the support queue and the nightly refresh on
small built rows. Names and e-mails are made up for the test."""

from tests.builders import bundle, day
from tillroll.operators import maintenance, reviews
from tillroll.plans import reports


def test_cascade_deletes(spark):
    t = bundle(
        spark,
        stores=[dict(id=1, user_id=1, name="a"), dict(id=2, user_id=1, name="b")],
        products=[dict(id=10, user_id=1, location_id=1, name="p", stock=1), dict(id=20, user_id=1, location_id=2, name="q", stock=1)],
        invoices=[dict(id=100, user_id=1, location_id=1, amount=5), dict(id=200, user_id=1, location_id=2, amount=7)],
        invoice_lines=[dict(id=1, sale_id=100, product_id=10, quantity=1, amount=5, item_name="p"),
                       dict(id=2, sale_id=100, product_id=20, quantity=1, amount=5, item_name="q"),
                       dict(id=3, sale_id=200, product_id=10, quantity=1, amount=7, item_name="p")],
        store_reviews=[dict(id=1, user_id=1, location_id=1, customer_name="r", rating=5)],
    )
    by_product = maintenance.delete_products(t, spark.createDataFrame([(20,)], "id long"))
    assert sorted(r.id for r in by_product["invoice_lines"].collect()) == [1, 3]
    by_store = maintenance.delete_stores(t, spark.createDataFrame([(1,)], "id long"))
    assert [r.id for r in by_store["stores"].collect()] == [2]
    assert [r.id for r in by_store["products"].collect()] == [20]
    assert [r.id for r in by_store["invoices"].collect()] == [200]
    assert [r.id for r in by_store["invoice_lines"].collect()] == [3]


def test_erase_customers_restocks_and_keeps_reviews(spark):
    t = bundle(
        spark,
        products=[dict(id=1, user_id=1, location_id=1, name="p", stock=2)],
        invoices=[dict(id=1, user_id=1, amount=5, customer_email=" Gone@Mail.test"), dict(id=2, user_id=2, amount=5, customer_email="gone@mail.test"),
                  dict(id=3, user_id=1, amount=5, customer_email="stay@mail.test")],
        invoice_lines=[dict(id=1, sale_id=1, product_id=1, quantity=3, amount=5, item_name="p")],
        store_reviews=[dict(id=1, user_id=1, customer_name="Gone", rating=4)],
    )
    out = maintenance.erase_customers(t, spark.createDataFrame([(1, "gone@mail.test")], "user_id long, email string"))
    assert sorted(r.id for r in out["invoices"].collect()) == [2, 3]
    assert [r.stock for r in out["products"].collect()] == [5]
    assert t.store_reviews.count() == 1


def test_support_queue_names_shops_and_orders_newest_first(spark):
    merchants = bundle(spark, merchants=[dict(id=1, business_name="Leaf")]).merchants
    messages = spark.createDataFrame(
        [(1, 1, "c", "s", "m", "New", day(-2)), (2, 9, "c", "s", "m", "New", day(-1)), (3, 1, "c", "s", "m", "New", None)],
        "id long, user_id long, category string, subject string, message string, status string, created_at timestamp_ntz",
    )
    got = sorted((r.rank, r.id, r.business_name) for r in reviews.support_queue(messages, merchants).collect())
    assert got == [(1, 2, "Unknown Shop"), (2, 1, "Leaf"), (3, 3, "Leaf")]


def test_nightly_refresh_counts_equal_the_reports(spark, sf_small):
    counts = {r.table_name: r.rows for r in reports.nightly_report_refresh_job(spark, sf_small).collect()}
    assert set(counts) == set(reports.NIGHTLY)
    for name in ("budget_summary", "top_products", "crm_backlog"):
        assert counts[name] == getattr(reports, f"{name}_report")(spark, sf_small).count()

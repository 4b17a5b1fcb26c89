"""Customers followed through changed and missing contacts, on a small built shop."""

from tests.builders import bundle
from tillroll.operators.identities import unify_customers


def sale(i, email, phone, user=1):
    return dict(id=i, user_id=user, customer_email=email, customer_phone=phone)


def edit(spark, rows):
    columns = "request_id long, kind string, user_id long, old_email string, email string, phone string"
    return spark.createDataFrame(rows, columns)


def customers(t):
    return {r.id: r.customer_id for r in unify_customers(t).collect()}


def test_customers_are_followed_through_any_number_of_changes(spark):
    # The contacts are made up for this test.
    sales = [
        sale(1, "a@shop.test", "100"), sale(2, " A@Shop.test ", None), sale(3, None, " 100 "),
        sale(4, "b@shop.test", "N/A"), sale(5, "c@shop.test", "n/a"), sale(6, "walkin@example.com", "N/A"),
        sale(7, "walkin@example.com", "N/A"), sale(8, None, ""), sale(9, "a@shop.test", "100", user=2),
        sale(10, "d@shop.test", "200"), sale(11, "a@shop.test", None, user=3), sale(12, "walkin@example.com", "200"),
    ]
    merchants = [dict(id=1, status=None), dict(id=2, status="approved"), dict(id=3, status="pending")]
    t = bundle(spark, merchants=merchants, invoices=sales)
    none = t.replace(back_office_requests=edit(spark, []))
    alone = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 12: 10}
    assert customers(none) == alone
    edits = [
        (1, "customer_edit", 1, "c@shop.test", "unused@shop.test", None),
        (2, "customer_edit", 1, "UNUSED@shop.test", None, "200"),
        (3, "customer_edit", 1, "b@shop.test", "N/A", " "),
        (4, "row_change", 1, "a@shop.test", "b@shop.test", None),
        (5, "customer_edit", 2, "a@shop.test", "d@shop.test", None),
    ]
    followed = t.replace(back_office_requests=edit(spark, edits + edits[:2]))
    assert customers(followed) == alone | {10: 5, 12: 5}


def test_a_shop_without_sales_has_no_customers(spark):
    assert customers(bundle(spark).replace(back_office_requests=edit(spark, []))) == {}

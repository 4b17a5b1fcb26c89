"""Reconciliation and basket pairs on small built shops."""

from decimal import Decimal

from tests.builders import bundle
from tillroll.operators.baskets import products_bought_together, reconcile_invoices


def coupon(i, kind, value, user=1, code="TEN"):
    return dict(id=i, user_id=user, coupon_code=code, discount_type=kind, discount_value=value)


def line(i, sale, product, amount=10):
    return dict(id=i, sale_id=sale, product_id=product, amount=amount, item_name="x")


def test_one_fitting_coupon_of_several_is_enough(spark):
    amounts = {1: 90, 2: 97, 3: 100, 4: "99.99", 5: "90.02", 6: 90, 7: 0, 8: 5, 9: 100, 10: -50}
    codes = {6: "ten", 7: "", 8: None, 9: "NONE", 10: "BIG"}
    t = bundle(
        spark,
        invoices=[dict(id=i, user_id=1, amount=a, promo_code=codes.get(i, "TEN")) for i, a in amounts.items()],
        invoice_lines=[line(i, i, 1, 100) for i in amounts if i not in (7, 8)],
        campaigns=[coupon(1, "percentage", 10), coupon(2, "amount", 3), coupon(3, "Percent", 50), coupon(4, "amount", 40, user=2),
                   coupon(5, "percentage", 150, code="BIG"), coupon(6, None, 1, code="BIG")],
    )
    got = {r.id: (r.amount, r.line_total) for r in reconcile_invoices(t).collect()}
    # 3 and 4 fit the coupon of an unknown type, which takes nothing off; 6 names no coupon, as case matters.
    assert got == {
        5: (Decimal("90.02"), Decimal("100.00")), 6: (Decimal("90.00"), Decimal("100.00")), 8: (Decimal("5.00"), Decimal("0.00")),
    }


def test_pairs_count_invoices_not_lines(spark):
    t = bundle(
        spark,
        merchants=[dict(id=1, status=None), dict(id=2, status="pending")],
        invoices=[dict(id=i, user_id=2 if i == 4 else 1, amount=1) for i in range(1, 5)],
        invoice_lines=[line(1, 1, 5), line(2, 1, 5), line(3, 1, 3), line(4, 2, 3), line(5, 2, 5), line(6, 2, 9),
                       line(7, 3, 5), line(8, 4, 3), line(9, 4, 5), line(10, 77, 3), line(11, 77, 5)],
    )
    assert sorted(map(tuple, products_bought_together(t).collect())) == [
        (1, 3, 5, 2, 2, 3), (1, 3, 9, 1, 2, 1), (1, 5, 9, 1, 3, 1)]

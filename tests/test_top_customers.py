"""The customer ranking on a small built shop. Names and e-mails are made up for the test."""

from decimal import Decimal as D

from tests.builders import bundle, day
from tillroll.operators.customers import top_customers


def test_spend_ranks_and_profit_uses_current_cost(spark):
    t = bundle(
        spark,
        merchants=[dict(id=1)],
        products=[dict(id=1, user_id=1, location_id=1, name="tea", buying_price=2), dict(id=2, user_id=1, location_id=1, name="pot")],
        invoices=[
            dict(id=1, user_id=1, amount=30, customer_email="Ana@mail.test ", customer_name="Ana", timestamp=day(-3)),
            dict(id=2, user_id=1, amount=25, customer_email="ana@mail.test", customer_name="Anna", timestamp=day(-5)),
            dict(id=3, user_id=1, amount=55, customer_email="bo@mail.test", customer_name="Bo", timestamp=day(-1)),
            dict(id=4, user_id=1, amount=60, timestamp=None),
            dict(id=5, user_id=1, amount=1, customer_email="cy@mail.test", timestamp=day(-2)),
        ],
        invoice_lines=[
            dict(id=1, sale_id=1, product_id=1, quantity=4, amount=20, item_name="tea"),
            dict(id=2, sale_id=1, product_id=2, quantity=None, amount=10, item_name="pot"),
            dict(id=3, sale_id=2, product_id=1, quantity=5, amount=25, item_name="tea"),
            dict(id=4, sale_id=3, product_id=9, quantity=1, amount=55, item_name="gone"),
        ],
    )
    got = [tuple(r) for r in top_customers(t, k=3).orderBy("rank").collect()]
    # Ana and Bo spent the same; Ana's first invoice is older. The guest of invoice 4 has no lines.
    assert got == [
        (1, 1, "guest-4", "Walk-in Customer", D("60.00"), 0, D("0.00"), 1, None),
        (1, 2, "ana@mail.test", "Ana", D("55.00"), 9, D("37.00"), 2, "2025-12-28 10:00:00"),
        (1, 3, "bo@mail.test", "Bo", D("55.00"), 1, D("55.00"), 1, "2025-12-30 10:00:00"),
    ]

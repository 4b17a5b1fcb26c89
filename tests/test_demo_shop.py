"""A one-merchant demo shop with expected figures worked out by hand.

Two stores, six products, six invoices over six days, three staff, four
expenses, two campaigns and two reviews; the stock is the stock after the
sales. The customers and addresses are made up for the test.
"""

from decimal import Decimal

import pytest

from tests.builders import AS_OF, bundle, day
from tillroll.operators import campaigns, customers, finance, products

D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    catalogue = [  # id, store, stock after sales, price, cost
        (1, 1, 21, 35, 15), (2, 1, 9, 55, 25), (3, 1, 36, 20, 8),
        (4, 2, 48, 12.5, 5), (5, 2, 25, 22, 9), (6, 2, 93, 15, 6),
    ]
    sales = [  # id, day, store, customer, amount, lines (product, qty, amount)
        (1, -5, 1, 1, 120, [(2, 1, 55), (3, 2, 40), (4, 2, 25)]),
        (2, -4, 1, 2, 70, [(1, 2, 70)]),
        (3, -3, 2, 3, 247, [(2, 3, 165), (6, 4, 60), (5, 1, 22)]),
        (4, -2, 2, 4, 15, [(6, 1, 15)]),
        (5, -1, 1, 5, 185, [(1, 1, 35), (2, 2, 110), (5, 2, 40)]),
        (6, 0, 1, 1, 110, [(3, 2, 40), (6, 2, 30), (5, 2, 40)]),
    ]
    lines, line_id = [], 0
    for sid, _, _, _, _, ls in sales:
        for pid, q, amt in ls:
            line_id += 1
            lines.append(dict(id=line_id, sale_id=sid, product_id=pid, quantity=q, amount=amt, item_name=f"P{pid}"))
    return bundle(
        spark,
        merchants=[dict(id=1, email="owner@shop.test", business_name="Shop", industry="garden", status="onboarded")],
        stores=[dict(id=1, user_id=1, name="L1"), dict(id=2, user_id=1, name="L2")],
        products=[dict(id=i, user_id=1, location_id=s, name=f"P{i}", stock=st, price=p, buying_price=c)
                  for i, s, st, p, c in catalogue],
        invoices=[dict(id=i, user_id=1, location_id=s, amount=a, location=f"L{s}", customer_name=f"U{u}",
                       customer_email=f"u{u}@mail.test", timestamp=day(d)) for i, d, s, u, a, _ in sales],
        invoice_lines=lines,
        staff=[dict(id=1, user_id=1, name="A", role="r", salary=3500, status="Active"),
               dict(id=2, user_id=1, name="B", role="r", salary=2400, status="Active"),
               dict(id=3, user_id=1, name="C", role="r", salary=1800, status="Inactive")],
        expenses=[dict(id=1, user_id=1, category="Rent", amount=1500, date=day(-10)),
                  dict(id=2, user_id=1, category="Utilities", amount=250, date=day(-8)),
                  dict(id=3, user_id=1, category="Software", amount=85, date=day(-5)),
                  dict(id=4, user_id=1, category="Marketing", amount=400, date=day(-2))],
        campaigns=[dict(id=1, user_id=1, name="K1", segment="all", channel="email", coupon_code="K1",
                        discount_type="percentage", discount_value=10, message_body="m", status="active"),
                   dict(id=2, user_id=1, name="K2", segment="all", channel="email", coupon_code="K2",
                        discount_type="amount", discount_value=20, message_body="m", status="active")],
        campaign_invitees=[dict(id=1, campaign_id=1, customer_email="u1@mail.test", clicked=True, converted=True, sale_id=6),
                           dict(id=2, campaign_id=1, customer_email="u2@mail.test", clicked=True, converted=False),
                           dict(id=3, campaign_id=1, customer_email="u5@mail.test", clicked=False, converted=False),
                           dict(id=4, campaign_id=2, customer_email="u3@mail.test", clicked=False, converted=False)],
        store_reviews=[dict(id=1, user_id=1, customer_name="U2", rating=4, created_at=day(-3)),
                       dict(id=2, user_id=1, customer_name="U5", rating=5, created_at=day(-1))],
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_budget(shop):
    r = one(finance.budget_summary(shop))
    assert (r.revenue, r.payroll_costs, r.operating_expenses, r.total_spend, r.net_profit) == (
        D("747.00"), D("5900.00"), D("2235.00"), D("8135.00"), D("-7388.00"))


def test_overview(shop):
    r = one(finance.overview_kpis(shop))
    assert (r.stock_count, r.reviews_count, r.avg_rating, r.retention) == (232, 2, D("4.5"), D("20.0"))


def test_revenue_by_location(shop):
    got = {r.label: r.revenue for r in finance.revenue_by_location(shop).collect()}
    assert got == {"L1": D("485.00"), "L2": D("262.00")}


def test_daily_trend(shop):
    rows = sorted(finance.daily_trend(shop, AS_OF).collect(), key=lambda r: r.day)
    assert [r.revenue for r in rows] == [D(x) for x in ("120.00", "70.00", "247.00", "15.00", "185.00", "110.00")]
    assert [r.spend for r in rows] == [D(x) for x in ("281.67", "196.67", "196.67", "596.67", "196.67", "196.67")]
    assert rows[0].label == "Dec 26"


def test_top_products_and_stock_value(shop):
    top = [(r.product_id, r.units, r.revenue) for r in sorted(products.top_products(shop).collect(), key=lambda r: r.rank)]
    assert top == [(6, 7, D("105.00")), (2, 6, D("330.00")), (5, 5, D("102.00")), (3, 4, D("80.00")), (1, 3, D("105.00"))]
    perf = products.product_performance(shop).collect()
    assert {r.merchant_units for r in perf} == {27}
    value = [(r.product_id, r.value) for r in sorted(products.top_stock_value(shop).collect(), key=lambda r: r.rank)]
    assert value == [(6, D("1395.00")), (1, D("735.00")), (3, D("720.00")), (4, D("600.00")), (5, D("550.00"))]


def test_top_spenders(shop):
    got = [(r.name, r.spend) for r in sorted(customers.top_spenders(shop).collect(), key=lambda r: r.rank)]
    assert got == [("U3", D("247.00")), ("U1", D("230.00")), ("U5", D("185.00")), ("U2", D("70.00")), ("U4", D("15.00"))]


def test_funnel(shop):
    got = {r.name: (r.clicks, r.conversions) for r in campaigns.campaign_funnel(shop).collect()}
    assert got == {"K1": (2, 1), "K2": (0, 0)}


def test_marketing_kpis(shop):
    r = one(customers.marketing_kpis(shop))
    assert (r.total_customers, r.avg_order_value, r.total_profit, r.vip_count) == (5, D("124.50"), D("423.00"), 3)


def test_segments(shop):
    got = {}
    for r in customers.customer_segments(shop, AS_OF).collect():
        got.setdefault(r.segment, set()).add(r.customer_key)
    assert got["vip"] == {"u1@mail.test", "u3@mail.test", "u5@mail.test"}
    assert got["high_volume"] == {"u1@mail.test", "u3@mail.test"}
    assert "inactive" not in got


def test_profile_directory_and_attribution_of_u1(shop):
    prof = {r.customer_key: r for r in customers.customer_profiles(shop).collect()}["u1@mail.test"]
    assert (prof.purchases_count, prof.total_qty) == (2, 11)
    last = {r.customer_key: r.last_product for r in customers.last_product(shop).collect()}
    assert last["u1@mail.test"] == "P3"
    directory = {r.customer_key: r for r in customers.customer_directory(shop).collect()}["u1@mail.test"]
    assert (directory.purchases_count, directory.last_purchased) == (6, "P5")
    assert [c.campaign_name for c in directory.campaigns] == ["K1"]
    attr = {r.id: r for r in campaigns.campaign_attribution(shop).collect()}[1]
    assert (attr.sale_amount, attr.is_new_customer) == (D("110.00"), False)
    assert attr.items == "P3 (x2), P6 (x2), P5 (x2)"

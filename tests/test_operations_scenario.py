"""One merchant's day of operations chained through the jobs: staff and
expense changes, a coupon campaign, a visit and a storefront order, a
customer edit and a staff delete, with the budget checked along the way.
All names, e-mails and addresses are made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import AS_OF, bundle, day
from tillroll.operators import campaigns, changes, checkout, customers, finance, listings, maintenance
from tillroll.sources.snapshot import overlay

D = Decimal
STAFF = "change_id long, op string, user_id long, id long, name string, role string, salary decimal(18,2), email string, phone string, status string"
EXPENSE = "change_id long, op string, user_id long, id long, category string, amount decimal(18,2), description string, date timestamp_ntz"


def _budget(t):
    r = finance.budget_summary(t).collect()[0]
    return r.revenue, r.payroll_costs, r.operating_expenses, r.total_spend, r.net_profit


def test_operations_day(spark):
    t = bundle(
        spark,
        merchants=[dict(id=1, email="m@shop.test", business_name="Shop", industry="garden", status="onboarded")],
        stores=[dict(id=1, user_id=1, name="Main")],
        products=[dict(id=1, user_id=1, location_id=1, name="P1", stock=50, price=25, buying_price=10),
                  dict(id=2, user_id=1, location_id=1, name="P2", stock=30, price=40, buying_price=18)],
        campaigns=[dict(id=1, user_id=1, name="Ten", segment="all", channel="email", coupon_code="TEN",
                        discount_type="percentage", discount_value=10, message_body="m", status="active",
                        start_date=day(-1), end_date=day(1))],
        campaign_invitees=[dict(id=1, campaign_id=1, customer_email="buyer@mail.test", clicked=False, converted=False)],
    )
    for feed in ([(1, "insert", 1, None, "Sam", "clerk", D("4500"), None, None, None)],
                 [(2, "update", 1, 1, "Sam", "clerk", D("4800"), None, None, None)]):
        staff, _ = changes.apply_changes(t, "staff", spark.createDataFrame(feed, STAFF))
        t = t.replace(staff=staff)
    for feed in ([(1, "insert", 1, None, "Rent", D("1200"), "rent", day(-1))],
                 [(2, "update", 1, 1, "Rent", D("1250"), "rent", None)]):
        expenses, _ = changes.apply_changes(t, "expenses", spark.createDataFrame(feed, EXPENSE))
        t = t.replace(expenses=expenses)
    assert [r.status for r in t.staff.collect()] == ["Active"]
    assert _budget(t) == (D("0.00"), D("4800.00"), D("1250.00"), D("6050.00"), D("-6050.00"))

    visits = spark.createDataFrame([(1, day(0, 9), 1, "Buyer@Mail.test")], "request_id long, ts timestamp_ntz, campaign_id long, email string")
    invitees, _ = campaigns.apply_promo_visits(t.replace(promo_visits=visits))
    t = t.replace(campaign_invitees=invitees)

    order = spark.createDataFrame(
        [(7, day(0, 10), "storefront", None, 1, 1, "Bea", "buyer@mail.test", "555", "1 Leaf Lane", None,
          [(1, 2), (2, 1)], None, None)],
        t.checkout_requests.schema,
    )
    judged, lines, remaining = checkout.judge_checkout(t.replace(checkout_requests=order))
    assert [(r.verdict, r.amount) for r in judged.collect()] == [("accepted", D("81.00"))]
    t = overlay(t, checkout.book_checkout(t, judged, lines, remaining))
    assert {r.id: r.stock for r in t.products.collect()} == {1: 48, 2: 29}
    inv = t.campaign_invitees.collect()[0]
    assert (inv.clicked, inv.converted, inv.sale_id) == (True, True, 1)
    directory = customers.customer_directory(t).collect()
    assert [(r.customer_key, r.address) for r in directory] == [("buyer@mail.test", "1 Leaf Lane")]
    attribution = campaigns.campaign_attribution(t).collect()[0]
    assert (attribution.sale_amount, attribution.is_new_customer) == (D("81.00"), True)

    edit = spark.createDataFrame([(1, 1, "BUYER@mail.test", "Bea Rose", None, None, "2 Fern Road")],
                                 "edit_id long, user_id long, old_email string, name string, email string, phone string, address string")
    t = t.replace(invoices=maintenance.rewrite_customers(t, edit))
    ledger = listings.sales_ledger(t).collect()[0]
    assert (ledger.customer_name, ledger.customer_address) == ("Bea Rose", "2 Fern Road")
    assert customers.customer_directory(t).collect()[0].name == "Bea Rose"
    assert _budget(t) == (D("81.00"), D("4800.00"), D("1250.00"), D("6050.00"), D("-5969.00"))

    staff, _ = changes.apply_changes(t, "staff", spark.createDataFrame(
        [(3, "delete", 1, 1, None, None, None, None, None, None)], STAFF))
    t = t.replace(staff=staff)
    assert _budget(t) == (D("81.00"), D("0.00"), D("1250.00"), D("1250.00"), D("-1169.00"))


def test_campaign_windows(spark):
    def camp(i, pct, start, end, status="active"):
        return dict(id=i, user_id=1, name=f"Offer{i}", segment="all", channel="email", coupon_code=f"OFFER{i}",
                    discount_type="percentage", discount_value=pct, message_body="m", status=status,
                    start_date=start, end_date=end)
    t = bundle(
        spark,
        merchants=[dict(id=1, status="onboarded")],
        stores=[dict(id=1, user_id=1, name="Main")],
        products=[dict(id=1, user_id=1, location_id=1, name="P", stock=100, price=20)],
        campaigns=[camp(1, 10, None, None, "stopped"), camp(2, 20, day(2), day(5)), camp(3, 30, day(-5), day(-2)),
                   camp(4, 40, day(-1), day(1))],
        campaign_invitees=[dict(id=i, campaign_id=i, customer_email="x@mail.test") for i in range(1, 5)],
    )
    till = [(i, AS_OF, "till", 1, None, 1, None, None, None, None, f"OFFER{i}", [(1, 1)], None, None) for i in range(1, 5)]
    shop = [(10 + i, AS_OF, "storefront", None, i, 1, None, "x@mail.test", None, None, None, None, 1, None) for i in range(1, 5)]
    req = spark.createDataFrame(till + shop, t.checkout_requests.schema)
    judged, lines, remaining = checkout.judge_checkout(t.replace(checkout_requests=req))
    got = {r.request_id: (r.verdict, r.amount) for r in judged.collect()}
    assert got == {
        1: ("promo_stopped", None), 2: ("promo_not_started", None), 3: ("promo_expired", None), 4: ("accepted", D("12.00")),
        11: ("promo_stopped", None), 12: ("promo_not_started", None), 13: ("promo_expired", None), 14: ("accepted", D("12.00")),
    }
    t2 = overlay(t, checkout.book_checkout(t, judged, lines, remaining))
    attr = {r.campaign_id: r for r in campaigns.campaign_attribution(t2).collect()}
    assert (attr[4].converted, attr[4].is_new_customer) == (True, True)
    again = t2.invoices.filter(F.col("customer_email") == "x@mail.test").limit(1).withColumn("id", F.lit(99).cast("bigint"))
    t3 = t2.replace(invoices=t2.invoices.unionByName(again))
    assert {r.campaign_id: r.is_new_customer for r in campaigns.campaign_attribution(t3).collect()}[4] is False

"""Edge cases of the business rules, each next to a second merchant so that
nothing leaks between tenants. Names and e-mails are made up for the test."""

from decimal import Decimal

from tests.builders import AS_OF, bundle, day
from tillroll.functions.exprs import apply_discount
from tillroll.operators import campaigns, checkout, customers, finance, products, reviews
from tillroll.sources.snapshot import overlay

D = Decimal
M = [dict(id=1, email="a@x.test", business_name="A", industry="i", status="onboarded"),
     dict(id=2, email="b@x.test", business_name="B", industry="i", status=None),
     dict(id=3, email="c@x.test", business_name="C", industry="i", status="pending")]


def test_merchant_without_rows_gets_zeros_and_full_series(spark):
    t = bundle(spark, merchants=M)
    budget = {r.user_id: r for r in finance.budget_summary(t).collect()}
    assert set(budget) == {1, 2}
    assert budget[2].net_profit == D("0.00")
    assert finance.daily_trend(t, AS_OF).count() == 12
    assert finance.monthly_expense_trend(t, AS_OF).count() == 12
    over = {r.user_id: r for r in finance.overview_kpis(t).collect()}
    assert (over[1].avg_rating, over[1].retention) == (D("0.0"), D("0.0"))


def test_rating_average_rounds_half_even(spark):
    t = bundle(spark, merchants=M, store_reviews=[
        dict(id=i, user_id=1, customer_name="x", rating=r) for i, r in enumerate([4, 4, 4, 5], 1)
    ] + [dict(id=9, user_id=2, customer_name="y", rating=1)])
    over = {r.user_id: r.avg_rating for r in finance.overview_kpis(t).collect()}
    assert over == {1: D("4.2"), 2: D("1.0")}


def _inv(i, uid=1, email=None, name=None, amount=10, ts=None):
    return dict(id=i, user_id=uid, amount=amount, customer_email=email, customer_name=name, timestamp=ts or day(-1))


def test_customer_keys_differ_on_purpose(spark):
    t = bundle(spark, merchants=M, invoices=[
        _inv(1), _inv(2),
        _inv(3, email="Same@Mail.test ", name="Ann"), _inv(4, email="same@mail.test", name="Anne"),
        _inv(5, uid=2, email="same@mail.test", name="Ann"),
    ])
    retention = {r.user_id: r.customers for r in finance.customer_retention(t).collect()}
    assert retention == {1: 1, 2: 1}
    profiles = [r for r in customers.customer_profiles(t).collect() if r.user_id == 1]
    assert sorted(r.customer_key for r in profiles) == ["guest-1", "guest-2", "same@mail.test"]
    directory = [r for r in customers.customer_directory(t).collect() if r.user_id == 1]
    assert sorted(r.customer_key for r in directory) == ["same@mail.test", "walkin@example.com"]
    spenders = [(r.email, r.name) for r in customers.top_spenders(t).collect() if r.user_id == 1]
    assert sorted(spenders) == [("same@mail.test", "Ann"), ("same@mail.test", "Anne"), ("walkin@example.com", "Walk-in Customer")]


def test_exactly_150_in_one_invoice_is_not_vip(spark):
    t = bundle(spark, merchants=M, invoices=[_inv(1, email="v@x.test", amount=150), _inv(2, email="w@x.test", amount="150.01")])
    segs = {(r.customer_key, r.segment) for r in customers.customer_segments(t, AS_OF).collect()}
    assert ("v@x.test", "vip") not in segs and ("w@x.test", "vip") in segs


def test_ties_and_missing_products(spark):
    t = bundle(spark, merchants=M,
               products=[dict(id=i, user_id=1, location_id=1, name=f"p{i}", stock=1, price=1) for i in range(10, 16)],
               invoices=[_inv(1)],
               invoice_lines=[dict(id=1, sale_id=1, product_id=99, quantity=2, amount=5, item_name="gone")])
    top = sorted(products.top_products(t).collect(), key=lambda r: r.rank)
    assert [r.product_id for r in top] == [99, 10, 11, 12, 13]
    profit = products.line_profit(t).collect()[0]
    assert (profit.unit_cost, profit.profit) == (D("0.00"), D("5.00"))


def test_higher_id_with_earlier_time_picks_different_sales(spark):
    t = bundle(spark, merchants=M,
               invoices=[_inv(1, email="e@x.test", ts=day(-1)), _inv(2, email="e@x.test", ts=day(-3))],
               invoice_lines=[dict(id=1, sale_id=1, product_id=1, quantity=1, amount=1, item_name="newest"),
                              dict(id=2, sale_id=2, product_id=1, quantity=1, amount=1, item_name="highest id")])
    assert customers.last_product(t).collect()[0].last_product == "newest"
    assert customers.customer_directory(t).collect()[0].last_purchased == "highest id"


def test_discount_rules(spark):
    rows = spark.createDataFrame(
        [(D("10.00"), "amount", D("20.00")), (D("10.00"), "percentage", D("150.00")), (D("10.00"), "Percent", D("50.00")),
         (D("10.00"), "percentage", None), (D("0.05"), "percentage", D("50.00"))],
        "total decimal(18,2), t string, v decimal(18,2)",
    )
    from pyspark.sql import functions as F
    got = [r[0] for r in rows.select(apply_discount(F.col("total"), F.col("t"), F.col("v"))).collect()]
    assert got == [D("0.00"), D("-5.00"), D("10.00"), D("10.00"), D("0.02")]


def test_window_bounds_and_null_status_are_valid(spark):
    t = bundle(spark, merchants=M, campaigns=[
        dict(id=1, user_id=1, name="n", segment="s", channel="c", message_body="m", coupon_code="X",
             start_date=AS_OF, end_date=AS_OF, status=None),
        dict(id=2, user_id=1, name="n", segment="s", channel="c", message_body="m", coupon_code="Y", status="Stopped"),
        dict(id=3, user_id=1, name="n", segment="s", channel="c", message_body="m", coupon_code="Z", status="stopped"),
    ])
    got = {r.campaign_id: r.verdict for r in campaigns.campaign_status_board(t, AS_OF).collect()}
    assert got == {1: "valid", 2: "valid", 3: "stopped"}


def test_sequential_stock_and_atomic_carts(spark):
    def cart(rid, items, ts):
        return dict(request_id=rid, ts=day(0, ts), channel="till", user_id=1, location_id=1,
                    items=[dict(product_id=p, quantity=q) for p, q in items])
    t = bundle(spark, merchants=M, stores=[dict(id=1, user_id=1, name="s")],
               products=[dict(id=1, user_id=1, location_id=1, name="a", stock=5, price=2),
                         dict(id=2, user_id=1, location_id=1, name="b", stock=5, price=3)],
               checkout_requests=[cart(1, [(1, 3)], 1), cart(2, [(1, 4)], 2), cart(3, [(1, 2)], 3),
                                  cart(4, [(2, 3), (2, 3)], 4), cart(4, [(2, 3), (2, 3)], 4)])
    judged, _, remaining = checkout.judge_checkout(t)
    got = {r.request_id: (r.verdict, r.amount) for r in judged.collect()}
    assert got == {1: ("accepted", D("6.00")), 2: ("no_stock", None), 3: ("accepted", D("4.00")), 4: ("no_stock", None)}
    left = {r.product_id: r.stock_after for r in remaining.collect()}
    assert left == {1: 0, 2: 5}


def test_storefront_negative_quantity_and_conversions(spark):
    base = dict(ts=day(0), channel="storefront", campaign_id=1, location_id=1, customer_email=" Buyer@Mail.test")
    t = bundle(spark, merchants=M, stores=[dict(id=1, user_id=1, name="s")],
               products=[dict(id=1, user_id=1, location_id=1, name="a", stock=5, price=20)],
               campaigns=[dict(id=1, user_id=1, name="k", segment="s", channel="c", message_body="m", coupon_code="K",
                               discount_type="percentage", discount_value=40, status="active")],
               campaign_invitees=[dict(id=7, campaign_id=1, customer_email="buyer@mail.test", clicked=False, converted=False),
                                  dict(id=8, campaign_id=1, customer_email="buyer@mail.test", clicked=False, converted=False)],
               checkout_requests=[dict(request_id=1, product_id=1, quantity=-1, **base),
                                  dict(request_id=2, product_id=1, quantity=None, **base)])
    judged, lines, remaining = checkout.judge_checkout(t)
    got = {r.request_id: (r.verdict, r.amount) for r in judged.collect()}
    assert got == {1: ("bad_quantity", None), 2: ("accepted", D("12.00"))}
    booked = overlay(t, checkout.book_checkout(t, judged, lines, remaining))
    inv = {r.id: r for r in booked.campaign_invitees.collect()}
    assert (inv[7].converted, inv[7].clicked, inv[8].converted) == (True, False, False)
    assert inv[7].sale_id == booked.invoices.collect()[0].id
    assert booked.products.collect()[0].stock == 4
    sale = booked.invoices.collect()[0]
    assert (sale.customer_email, sale.promo_code, sale.customer_name, sale.location) == (
        "buyer@mail.test", "K", "Valued Customer", "s")


def test_duplicate_invitee_click_updates_lowest_id(spark):
    t = bundle(spark, merchants=M,
               campaigns=[dict(id=1, user_id=1, name="k", segment="s", channel="c", message_body="m", status="active")],
               campaign_invitees=[dict(id=3, campaign_id=1, customer_email="d@x.test", clicked=False),
                                  dict(id=4, campaign_id=1, customer_email="d@x.test", clicked=False)],
               promo_visits=[dict(request_id=1, ts=day(-1), campaign_id=1, email=" D@x.test"),
                             dict(request_id=2, ts=day(-2), campaign_id=1, email="d@x.test"),
                             dict(request_id=3, ts=day(-2), campaign_id=9, email="d@x.test")])
    updated, refused = campaigns.apply_promo_visits(t)
    got = {r.id: (r.clicked, r.clicked_at) for r in updated.collect()}
    assert got == {3: (True, day(-2)), 4: (False, None)}
    assert [r.reason for r in refused.collect()] == ["campaign_not_found"]


def test_review_intake_same_reviewer_different_case(spark):
    t = bundle(spark, merchants=M, invoices=[_inv(1, name="Ann Lee", amount=5) | dict(location_id=4)])
    subs = bundle(spark, store_reviews=[
        dict(id=1, user_id=1, customer_name="ann lee ", rating=2, comment="meh", location_id=0, created_at=day(-2)),
        dict(id=2, user_id=1, customer_name="ANN LEE", rating=5, comment=None, location_id=None, created_at=day(-1)),
        dict(id=3, user_id=1, customer_name="Bob", rating=1, created_at=day(-1)),
        dict(id=4, user_id=2, customer_name="Ann Lee", rating=1, created_at=day(-1)),
    ]).store_reviews
    verified, dropped = reviews.review_intake(t, subs)
    rows = reviews.upsert_reviews(verified).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.customer_name, r.rating, r.comment, r.status, r.location_id) == (1, "ann lee ", 5, None, "New", 4)
    assert sorted(r.id for r in dropped.collect()) == [3, 4]


def test_voided_converted_sale_stays_converted_and_upper_case_sales_count_as_new(spark):
    from tillroll.operators import maintenance
    t = bundle(spark, merchants=M,
               campaigns=[dict(id=1, user_id=1, name="k", segment="s", channel="c", message_body="m")],
               campaign_invitees=[dict(id=1, campaign_id=1, customer_email="u@x.test", converted=True, sale_id=5),
                                  dict(id=2, campaign_id=1, customer_email="v@x.test", converted=True, sale_id=6)],
               invoices=[_inv(5, email="u@x.test"), _inv(6, email="V@X.TEST"), _inv(7, email="V@X.TEST")])
    voided = maintenance.void_sales(t, t.invoices.filter("id = 5").select("id"))
    after = t.replace(invoices=voided["invoices"], invoice_lines=voided["invoice_lines"])
    rows = {r.id: r for r in campaigns.campaign_attribution(after).collect()}
    assert (rows[1].converted, rows[1].customer_name, rows[1].items, rows[1].sale_amount) == (True, "N/A", "N/A", D("0.00"))
    assert rows[2].is_new_customer is True


def test_a_till_sale_without_an_email_converts_nobody(spark):
    sales = spark.createDataFrame(
        [(1, 1, "walkin@example.com", "till", 11), (2, 1, "buyer@mail.test", "till", 12)],
        "request_id long, campaign_id long, customer_email string, channel string, sale_id long",
    ).selectExpr("*", "timestamp_ntz'2025-12-01 10:00:00' AS ts")
    t = bundle(spark, campaign_invitees=[dict(id=7, campaign_id=1, customer_email="walkin@example.com"),
                                         dict(id=8, campaign_id=1, customer_email="buyer@mail.test")])
    got = {r.id: (r.converted, r.sale_id) for r in checkout.record_conversions(t.campaign_invitees, sales).collect()}
    assert got == {7: (None, None), 8: (True, 12)}

"""Store and merchant narrowing, segment selection and audiences from target
lists. E-mails are made up for the test."""

from tests.builders import AS_OF, bundle, day
from tillroll.operators.scope import narrow
from tillroll.operators import campaigns, customers, finance

M = [dict(id=1, status="onboarded"), dict(id=2, status="approved"), dict(id=3, status="pending")]


def _shop(spark):
    return bundle(
        spark, merchants=M,
        products=[dict(id=1, user_id=1, location_id=1, name="a", buying_price=1)],
        invoices=[dict(id=1, user_id=1, location_id=1, amount=10, customer_email="x@t.test", timestamp=day(-1)),
                  dict(id=2, user_id=1, location_id=2, amount=20, customer_email="y@t.test", timestamp=day(-9)),
                  dict(id=3, user_id=2, location_id=3, amount=30, customer_email="z@t.test", timestamp=day(-1)),
                  dict(id=4, user_id=3, location_id=4, amount=40, customer_email="w@t.test", timestamp=day(-1))],
        invoice_lines=[dict(id=1, sale_id=1, product_id=1, quantity=7, amount=10, item_name="a"),
                       dict(id=2, sale_id=2, product_id=1, quantity=1, amount=20, item_name="a")],
    )


def test_narrow_to_one_store_keeps_the_cost_catalogue(spark):
    t = narrow(_shop(spark), user_ids=[1], location_id=1)
    assert [r.id for r in t.invoices.collect()] == [1]
    assert [r.id for r in t.invoice_lines.collect()] == [1]
    assert t.products.count() == 1
    assert [r.user_id for r in finance.budget_summary(t).collect()] == [1]


def test_segment_customers(spark):
    t = _shop(spark)
    vip = {r.customer_key for r in customers.segment_customers(t, "high_volume", AS_OF).collect()}
    assert vip == {"x@t.test"}
    inactive = {r.customer_key for r in customers.segment_customers(t, "inactive", AS_OF).collect()}
    assert inactive == {"y@t.test"}
    buyers = {r.customer_key for r in customers.segment_customers(t, "product_purchasers", AS_OF, product_id=1).collect()}
    assert buyers == {"x@t.test", "y@t.test"}
    everyone = customers.segment_customers(t, "product_purchasers", AS_OF).count()
    assert everyone == 3
    assert customers.segment_customers(t, "nonsense", AS_OF).count() == 0


def test_build_audience_from_targets(spark):
    t = bundle(spark, merchants=M,
               campaigns=[dict(id=5, user_id=1, name="old", segment="s", channel="c", message_body="m")],
               campaign_invitees=[dict(id=9, campaign_id=5, customer_email="a@t.test")])
    requests = spark.createDataFrame(
        [(1, 1, "new", "vip", "email", "WELCOME", "amount", None, "hi", 3, None, None, None,
          [" A@t.test", "", "N/A", "walkin@example.com", "a@t.test", None, "b@t.test"])],
        "request_id long, user_id long, name string, segment string, channel string, coupon_code string, "
        "discount_type string, discount_value decimal(18,2), message_body string, recipients_count int, "
        "sent_at timestamp_ntz, start_date timestamp_ntz, end_date timestamp_ntz, target_emails array<string>",
    )
    new_campaigns, new_invitees = campaigns.build_audience(t, requests)
    c = new_campaigns.collect()[0]
    assert (c.id, c.status, c.name) == (6, "active", "new")
    got = sorted((r.id, r.campaign_id, r.customer_email, r.clicked, r.converted) for r in new_invitees.collect())
    assert got == [(10, 6, "a@t.test", False, False), (11, 6, "a@t.test", False, False), (12, 6, "b@t.test", False, False)]


def test_segment_of_one_store_and_attribution_of_one_campaign(spark):
    t = _shop(spark)
    store_one = {r.customer_key for r in customers.segment_customers(t, "all", AS_OF, location_id=1).collect()}
    assert store_one == {"x@t.test"}
    t2 = bundle(spark, merchants=M,
                campaigns=[dict(id=1, user_id=1, name="a", segment="s", channel="c", message_body="m"),
                           dict(id=2, user_id=1, name="b", segment="s", channel="c", message_body="m")],
                campaign_invitees=[dict(id=1, campaign_id=1, customer_email="q@t.test"),
                                   dict(id=2, campaign_id=2, customer_email="q@t.test")])
    assert [r.id for r in campaigns.campaign_attribution(t2, campaign_id=2).collect()] == [2]


def test_the_last_product_comes_from_the_chosen_store(spark):
    sale = dict(user_id=1, amount=5, customer_name="Ann", customer_email="ann@mail.test")
    t = bundle(
        spark,
        merchants=[dict(id=1, email="m@x.test", status="approved")],
        invoices=[dict(id=1, location_id=1, timestamp=day(-3), **sale), dict(id=2, location_id=2, timestamp=day(-1), **sale)],
        invoice_lines=[dict(id=1, sale_id=1, product_id=1, quantity=1, amount=5, item_name="Lamp"),
                       dict(id=2, sale_id=2, product_id=2, quantity=1, amount=5, item_name="Rug")],
    )
    last = lambda store: [r.last_product for r in customers.segment_customers(t, "all", location_id=store).collect()]
    assert (last(None), last(1), last(2)) == (["Rug"], ["Lamp"], ["Rug"])

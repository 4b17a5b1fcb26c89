"""Checkout: judge, price and book till and storefront requests.

Requests arrive as one feed (``channel`` 'till' or 'storefront'); repeated
deliveries share a request_id and are served once. Each request is judged at
its own ``ts``. Checks run in a fixed order and the first failure is the
verdict; requests that pass every check compete for stock together, in
``(ts, request_id)`` order (see :mod:`tillroll.operators.allocation`).

Till checks: empty, bad_quantity, the coupon (promo_not_found, promo_stopped,
promo_not_started, promo_expired), bad_store, then per line in order
unknown_product and wrong_store, and finally no_stock.

Storefront checks: missing_fields, campaign_not_found, promo_stopped,
promo_not_started, promo_expired, not_invited, empty, bad_quantity, then per
line unknown_product and wrong_store, and finally no_stock.

The amount of an accepted request is the catalogue price times quantity,
summed, after the campaign's discount, half-even to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    NOT_AVAILABLE,
    STOREFRONT_LABEL,
    VALUED_CUSTOMER,
    WALKIN_EMAIL,
    WALKIN_NAME,
    apply_discount,
    campaign_verdict,
    is_empty,
    money,
    norm,
    or_default,
)
from tillroll.functions.ranking import hour_slice, id_slice, number_rows
from tillroll.operators.allocation import allocate
from tillroll.operators.campaigns import distinct_requests, first_campaign_by_code
from tillroll.session import cut_lineage
from tillroll.sources.tables import Tables


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), F.col("user_id").alias("p_user"), F.col("location_id").alias("p_store"),
        F.col("name").alias("item_name"), "price",
    )


def _explode_lines(req: DataFrame, lines_col) -> DataFrame:
    exploded = req.select("request_id", "merchant", "location_id", F.posexplode(lines_col).alias("position", "line"))
    return exploded.select(
        "request_id", "merchant", "location_id", F.col("position").cast("int").alias("position"),
        F.col("line.product_id").alias("product_id"), F.col("line.quantity").alias("quantity"),
    )


def _line_checks(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Priced lines, and per request the first failing line's reason."""
    priced = lines.join(_catalogue(products), "product_id", "left")
    reason = (
        F.when(~F.coalesce(F.col("p_user") == F.col("merchant"), F.lit(False)), F.lit("unknown_product"))
        .when(~F.coalesce(F.col("p_store") == F.col("location_id"), F.lit(False)), F.lit("wrong_store"))
    )
    priced = priced.withColumn("line_reason", reason)
    first = priced.groupBy("request_id").agg(
        F.min_by("line_reason", F.when(F.col("line_reason").isNotNull(), F.col("position"))).alias("line_reason")
    )
    priced = priced.withColumn("amount", money(F.col("price") * F.col("quantity")))
    return priced, first


def price_carts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Price the lines of till carts that name only the merchant's products at
    the request's store. Returns (priced lines, refused carts with reason)."""
    req = distinct_requests(t.checkout_requests).filter(F.col("channel") == "till")
    req = req.withColumn("merchant", F.col("user_id"))
    lines, first = _line_checks(_explode_lines(req, F.col("items")), t.products)
    empty = F.col("items").isNull() | (F.size("items") == 0)
    judged = req.select("request_id", empty.alias("empty")).join(first, "request_id", "left")
    reason = F.when(F.col("empty"), F.lit("empty")).otherwise(F.col("line_reason"))
    judged = judged.select("request_id", reason.alias("reason"))
    ok = judged.filter(F.col("reason").isNull()).select("request_id")
    priced = lines.join(ok, "request_id", "left_semi").select(
        "request_id", "position", "product_id", "quantity", "item_name", "amount"
    )
    refused = judged.filter(F.col("reason").isNotNull())
    return priced, refused


def _till(t: Tables, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    till = req.filter(F.col("channel") == "till").drop("campaign_id").withColumn("merchant", F.col("user_id"))
    lines, first_bad_line = _line_checks(_explode_lines(till, F.col("items")), t.products)
    camps = first_campaign_by_code(t.campaigns).withColumnRenamed("user_id", "merchant")
    stores = t.stores.select(F.col("id").alias("location_id"), F.col("user_id").alias("store_user"))
    j = (
        till.join(camps, (till["merchant"] == camps["merchant"]) & (till["promo_code"] == camps["coupon_code"]), "left")
        .drop(camps["merchant"])
        .join(stores, "location_id", "left")
        .join(first_bad_line, "request_id", "left")
    )
    has_code = ~is_empty("promo_code")
    verdict = campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), F.col("ts"))
    reason = F.coalesce(
        F.when(F.col("items").isNull() | (F.size("items") == 0), F.lit("empty")),
        F.when(F.exists("items", lambda x: F.coalesce(x["quantity"] < 1, F.lit(True))), F.lit("bad_quantity")),
        F.when(has_code & F.col("campaign_id").isNull(), F.lit("promo_not_found")),
        F.when(has_code & (verdict != "valid"), F.concat(F.lit("promo_"), verdict)),
        F.when(~F.coalesce(F.col("store_user") == F.col("merchant"), F.lit(False)), F.lit("bad_store")),
        F.col("line_reason"),
    )
    judged = j.select(
        "request_id", "ts", "channel", "merchant", "location_id",
        F.when(has_code, F.col("campaign_id")).alias("campaign_id"),
        F.when(has_code, F.col("promo_code")).alias("code"),
        F.when(has_code, F.col("discount_type")).alias("discount_type"),
        F.when(has_code, F.col("discount_value")).alias("discount_value"),
        or_default("customer_name", WALKIN_NAME).alias("customer_name"),
        or_default("customer_email", WALKIN_EMAIL).alias("customer_email"),
        or_default("customer_phone", NOT_AVAILABLE).alias("customer_phone"),
        "customer_address",
        reason.alias("reason"),
    )
    return judged, lines


def _storefront(t: Tables, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    camps = t.campaigns.select(
        F.col("id").alias("campaign_id"), F.col("user_id").alias("merchant"), "status", "start_date", "end_date",
        "discount_type", "discount_value", F.col("coupon_code").alias("code"), F.lit(True).alias("camp_found"),
    )
    invited = (
        t.campaign_invitees.select("campaign_id", F.col("customer_email").alias("email_key"))
        .distinct()
        .withColumn("invited", F.lit(True))
    )
    single = F.array(F.struct(F.col("product_id"), F.coalesce("quantity", F.lit(1)).cast("int").alias("quantity")))
    sf = (
        req.filter(F.col("channel") == "storefront")
        .drop("user_id")
        .withColumn("lines", F.when(F.col("items").isNull(), single).otherwise(F.col("items")))
        .withColumn("email_key", norm("customer_email"))
        .join(camps, "campaign_id", "left")
        .join(invited, ["campaign_id", "email_key"], "left")
    )
    lines, first_bad_line = _line_checks(_explode_lines(sf, F.col("lines")), t.products)
    sf = sf.join(first_bad_line, "request_id", "left")
    verdict = campaign_verdict(F.col("status"), F.col("start_date"), F.col("end_date"), F.col("ts"))
    missing = F.col("campaign_id").isNull() | F.col("location_id").isNull() | is_empty("customer_email")
    reason = F.coalesce(
        F.when(missing, F.lit("missing_fields")),
        F.when(F.col("camp_found").isNull(), F.lit("campaign_not_found")),
        F.when(verdict != "valid", F.concat(F.lit("promo_"), verdict)),
        F.when(F.col("invited").isNull(), F.lit("not_invited")),
        F.when(F.size("lines") == 0, F.lit("empty")),
        F.when(F.exists("lines", lambda x: F.coalesce(x["quantity"] < 1, F.lit(False))), F.lit("bad_quantity")),
        F.col("line_reason"),
    )
    judged = sf.select(
        "request_id", "ts", "channel", "merchant", "location_id", "campaign_id", "code", "discount_type",
        "discount_value",
        or_default("customer_name", VALUED_CUSTOMER).alias("customer_name"),
        F.col("email_key").alias("customer_email"),
        or_default("customer_phone", NOT_AVAILABLE).alias("customer_phone"),
        "customer_address",
        reason.alias("reason"),
    )
    return judged, lines


def judge_checkout(t: Tables, order: tuple[str, ...] = ("ts", "request_id"), requests: DataFrame | None = None):
    """Judge every distinct request of both channels.

    Returns (requests with verdict and amount, priced lines, remaining stock).
    Stock is allocated across both channels together in ``order``.
    """
    req = cut_lineage(distinct_requests(t.checkout_requests if requests is None else requests))
    till, till_lines = _till(t, req)
    shop, shop_lines = _storefront(t, req)
    judged = cut_lineage(till.unionByName(shop))
    lines = cut_lineage(
        till_lines.unionByName(shop_lines).select(
            "request_id", "position", "product_id", "quantity", "item_name", "price", "amount"
        )
    )
    passed = judged.filter(F.col("reason").isNull()).select("request_id", "ts")
    demand = lines.join(passed, "request_id").select("request_id", "ts", "product_id", "quantity")
    stock = t.products.select(F.col("id").alias("product_id"), "stock")
    verdicts, remaining = allocate(demand, stock, order)
    totals = lines.groupBy("request_id").agg(F.sum("amount").alias("total"))
    out = judged.join(verdicts, "request_id", "left").join(totals, "request_id", "left")
    verdict = F.coalesce(
        F.col("reason"), F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("no_stock"))
    )
    amount = F.when(
        verdict == "accepted",
        apply_discount(F.coalesce("total", F.lit(0).cast("decimal(18,2)")), F.col("discount_type"), F.col("discount_value")),
    )
    out = out.withColumn("verdict", verdict).withColumn("amount", amount).drop("accepted", "total")
    return out, lines, remaining


def book_checkout(t: Tables, judged: DataFrame, lines: DataFrame, remaining: DataFrame, order=("ts", "request_id"),
                  first_ids: tuple[int, int] | None = None):
    """The changes that booking the accepted requests makes, as deltas.

    Returns a dict of DataFrames: ``new_invoices`` and ``new_lines`` (new ids
    follow the highest existing ids, or ``first_ids`` when given, in arrival
    order), ``products`` (rows whose stock changed, with the new stock),
    ``campaign_invitees`` (rows changed by conversions) and ``refused``
    (requests with their reason). :func:`tillroll.sources.snapshot.overlay`
    applies such deltas to the tables.
    """
    accepted = judged.filter(F.col("verdict") == "accepted")
    if first_ids is None:
        inv_base = t.invoices.agg(F.max("id")).first()[0] or 0
        line_base = t.invoice_lines.agg(F.max("id")).first()[0] or 0
    else:
        inv_base, line_base = first_ids
    order_cols = [F.col(c) for c in order]
    sale_slice = hour_slice("ts") if order[0] == "ts" else id_slice(order[0])
    numbered = number_rows(accepted, [], order_cols, sale_slice, name="__n")
    numbered = numbered.withColumn("sale_id", (F.lit(inv_base) + F.col("__n")).cast("bigint")).drop("__n")
    store_names = t.stores.select(F.col("id").alias("location_id"), F.col("name").alias("store_name"))
    new_invoices = numbered.join(store_names, "location_id", "left").select(
        F.col("sale_id").alias("id"), F.col("merchant").alias("user_id"), "location_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.when(F.col("channel") == "storefront", F.coalesce("store_name", F.lit(STOREFRONT_LABEL)))
        .otherwise(F.col("store_name")).alias("location"),
        "customer_name", "customer_email", "customer_phone", "customer_address",
        F.col("code").alias("promo_code"), F.col("ts").alias("timestamp"),
    )
    booked_lines = lines.join(numbered.select("request_id", "sale_id"), "request_id")
    booked_lines = number_rows(
        booked_lines, [], [F.col("sale_id"), F.col("position")], id_slice("sale_id"), name="__n"
    ).withColumn("id", (F.lit(line_base) + F.col("__n")).cast("bigint"))
    new_lines = booked_lines.select(
        "id", "sale_id", "product_id", "quantity", F.col("amount").cast("decimal(18,2)").alias("amount"), "item_name"
    )
    changed_stock = remaining.filter(F.col("taken") > 0).select(F.col("product_id").alias("id"), "stock_after")
    products = t.products.join(changed_stock, "id").withColumn("stock", F.col("stock_after").cast("int")).select(
        *t.products.columns
    )
    invitees = record_conversions(t.campaign_invitees, numbered, changed_only=True)
    refused = judged.filter(F.col("verdict") != "accepted").select("request_id", "ts", "channel", F.col("verdict").alias("reason"))
    return {
        "new_invoices": new_invoices,
        "new_lines": new_lines,
        "products": products,
        "campaign_invitees": invitees,
        "refused": refused,
    }


def record_conversions(invitees: DataFrame, sales: DataFrame, changed_only: bool = False) -> DataFrame:
    """Mark the invited buyer of each coupon sale converted.

    ``sales`` has campaign_id, customer_email, channel, ts, request_id and
    sale_id. The target is the lowest-id invitee of the campaign with the
    buyer's trimmed, lower-cased e-mail. The latest sale wins; till sales also
    set clicked and a missing click time. Buyers who were not invited add no row,
    and walk-in customers of the till convert nobody.
    With ``changed_only`` only the converted rows are returned.
    """
    targets = invitees.groupBy("campaign_id", "customer_email").agg(F.min("id").alias("target_id"))
    coupon_sales = sales.filter(F.col("campaign_id").isNotNull()).withColumn("email_key", norm("customer_email"))
    coupon_sales = coupon_sales.filter((F.col("channel") != "till") | (F.col("email_key") != WALKIN_EMAIL))
    hits = coupon_sales.join(
        targets, (coupon_sales["campaign_id"] == targets["campaign_id"]) & (coupon_sales["email_key"] == targets["customer_email"])
    )
    per_target = hits.groupBy("target_id").agg(
        F.max_by("sale_id", F.struct("ts", "request_id")).alias("conv_sale"),
        F.bool_or(F.col("channel") == "till").alias("till_sale"),
        F.min(F.when(F.col("channel") == "till", F.col("ts"))).alias("till_ts"),
    )
    j = invitees.join(per_target, F.col("id") == F.col("target_id"), "inner" if changed_only else "left")
    hit = F.col("target_id").isNotNull()
    till = F.coalesce("till_sale", F.lit(False))
    return j.select(
        "id", "campaign_id", "customer_email",
        F.when(hit & till, F.lit(True)).otherwise(F.col("clicked")).alias("clicked"),
        F.when(hit & till, F.coalesce("clicked_at", "till_ts")).otherwise(F.col("clicked_at")).alias("clicked_at"),
        F.when(hit, F.lit(True)).otherwise(F.col("converted")).alias("converted"),
        F.when(hit, F.col("conv_sale")).otherwise(F.col("sale_id")).alias("sale_id"),
    )


def allocate_stock(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Which carts of both channels the stock serves, store and merchant ignored.

    A cart is in scope when it has at least one line and every line names an
    existing product with quantity at least 1; other carts are not output.
    Returns (request_id, accepted) and the stock left per product.
    """
    req = distinct_requests(t.checkout_requests)
    single = F.array(F.struct(F.col("product_id"), F.coalesce("quantity", F.lit(1)).cast("int").alias("quantity")))
    lines = req.select(
        "request_id", "ts", F.posexplode(F.when(F.col("items").isNull(), single).otherwise(F.col("items"))).alias("pos", "line")
    ).select("request_id", "ts", "line.product_id", "line.quantity")
    known = t.products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    broken = F.col("known").isNull() | ~F.coalesce(F.col("quantity") >= 1, F.lit(False))
    bad = lines.join(known, "product_id", "left").filter(broken).select("request_id").distinct()
    demand = lines.join(bad, "request_id", "left_anti")
    stock = t.products.select(F.col("id").alias("product_id"), "stock")
    return allocate(demand, stock)

"""Which invoices belong to the same customer, although contacts change or are missing.

An invoice ties its e-mail to its phone, and a merchant's edit of a customer ties the
old e-mail to the new e-mail and phone. Whatever is tied together, through any number
of ties, is one customer of that merchant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import WALKIN_EMAIL, norm, scoped, strip_ws
from tillroll.functions.graph import components
from tillroll.sources.tables import Tables


def _contact(kind: str, value: Column) -> Column:
    """An e-mail or phone within its merchant; NULL if it names nobody."""
    named = ~norm(value).isin("", "n/a", WALKIN_EMAIL)
    key = norm(value) if kind == "email" else strip_ws(value)
    return F.when(named, F.struct("user_id", F.lit(kind).alias("kind"), key.alias("value")))


def _ties(rows: DataFrame, *contacts: Column) -> DataFrame:
    """Each row's contacts, tied to the first of them."""
    listed = rows.select(F.array_compact(F.array(*contacts)).alias("contacts")).where(F.size("contacts") > 1).distinct()
    return listed.select(
        F.col("contacts")[0].alias("other"), F.explode(F.slice("contacts", 2, len(contacts))).alias("node")
    ).select("node", "other")


def unify_customers(t: Tables) -> DataFrame:
    """``id``, ``user_id`` and ``customer_id``, the lowest invoice id of the same customer.

    An invoice without a usable e-mail or phone is a customer of its own. Invoices are
    brought down to one row for each contact before contacts are connected.
    """
    email, phone = _contact("email", F.col("customer_email")), _contact("phone", F.col("customer_phone"))
    invoices = scoped(t.invoices, t.merchants).select("id", "user_id", "customer_email", "customer_phone")
    edits = t.back_office_requests.where("kind = 'customer_edit'")
    named = (("email", "old_email"), ("email", "email"), ("phone", "phone"))
    changed = _ties(edits, *(_contact(kind, F.col(c)) for kind, c in named))
    roots = components(_ties(invoices, email, phone).union(changed))
    placed = invoices.select("id", "user_id", F.coalesce(email, phone).alias("node"))
    lowest = placed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    rooted = lowest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    customers = rooted.groupBy("root").agg(F.min("id").alias("customer_id"))
    known = rooted.join(customers, "root").select("node", "customer_id")
    return placed.join(known, "node", "left").select(
        "id", "user_id", F.coalesce("customer_id", "id").alias("customer_id")
    )

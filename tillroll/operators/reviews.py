"""Reviews: purchase-verified intake, the CRM ticket list and escalations, and
the platform support queue.

A review is verified by the reviewer's *name* only: some invoice of the
merchant must carry that name (trimmed, case-insensitive). One review is kept
per merchant and name; a repeat overwrites rating, comment and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_blank, norm, scoped, strip_ws
from tillroll.functions.ranking import hour_slice, rank_within
from tillroll.operators.campaigns import append_with_ids
from tillroll.session import cut_lineage
from tillroll.sources.tables import Tables


def newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("id")]


def crm_backlog(t: Tables, max_rating: int | None = None) -> DataFrame:
    """Every review of in-scope merchants as a ticket, newest first per merchant.

    ``max_rating`` keeps only reviews rated at most that many stars."""
    reviews = scoped(t.store_reviews, t.merchants)
    if max_rating is not None:
        reviews = reviews.filter(F.col("rating") <= max_rating)
    return rank_within(reviews, ["user_id"], newest_first(), hour_slice("created_at", descending=True))


def escalation_list(t: Tables, max_rating: int = 2) -> DataFrame:
    """Reviews rated at most ``max_rating`` stars, newest first per merchant."""
    return crm_backlog(t, max_rating).select(
        "id", "user_id", "customer_name", "rating", "comment", "created_at", "rank"
    )


def _usable_store(c: str):
    return F.when(F.col(c).isNotNull() & (F.col(c) != 0), F.col(c))


def review_intake(t: Tables, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verify review submissions and fold them into one review per merchant and name.

    ``submissions`` has id, user_id, customer_name, rating, comment,
    location_id and created_at; ids give the arrival order. Returns the
    upserted reviews and the dropped (unverified) submissions.
    """
    subs = submissions.withColumn("name_key", norm("customer_name"))
    buyers = (
        t.invoices.select("user_id", norm("customer_name").alias("name_key"), "id", "location_id")
        .filter(F.col("name_key").isNotNull())
        .groupBy("user_id", "name_key")
        .agg(F.min_by("location_id", "id").alias("sale_store"), F.lit(True).alias("bought"))
    )
    known = t.merchants.select(F.col("id").alias("user_id"))
    checked = subs.join(known, "user_id", "left_semi").join(buyers, ["user_id", "name_key"], "left")
    verified = checked.filter(F.col("bought"))
    dropped = subs.join(verified.select("id"), "id", "left_anti")
    return verified, dropped


def upsert_reviews(verified: DataFrame) -> DataFrame:
    """One review per (merchant, name key): first id and spelling, last rating,
    comment and time, status reset to 'New', and the best known store."""
    last = F.struct("rating", "comment", "created_at", "location_id")
    agg = verified.groupBy("user_id", "name_key").agg(
        F.min_by(F.struct("id", "customer_name"), "id").alias("first"),
        F.max_by(last, "id").alias("last"),
        F.max("sale_store").alias("sale_store"),
        F.max_by("location_id", F.when(_usable_store("location_id").isNotNull(), F.col("id"))).alias("earlier_store"),
    )
    store = F.coalesce(
        F.when(F.col("last.location_id").isNotNull() & (F.col("last.location_id") != 0), F.col("last.location_id")),
        F.col("sale_store"),
        F.col("earlier_store"),
    )
    return agg.select(
        F.col("first.id").alias("id"), "user_id", F.col("first.customer_name").alias("customer_name"),
        F.col("last.rating").alias("rating"), F.col("last.comment").alias("comment"),
        F.lit("New").alias("status"), store.cast("bigint").alias("location_id"),
        F.col("last.created_at").alias("created_at"),
    )


def judge_reviews(t: Tables, requests: DataFrame) -> DataFrame:
    """Submitted reviews with their trimmed name, its key, their store and, if refused, why.

    ``requests`` has change_id (the order), ts, user_id, location_id, customer_name,
    rating and comment. A store that isn't given is that of the customer's first invoice.
    """
    buyers = (
        t.invoices.select("user_id", norm("customer_name").alias("name_key"), "id", "location_id")
        .where(F.col("name_key") != "")
        .groupBy("user_id", "name_key")
        .agg(F.min("id").alias("first_sale"), F.min_by("location_id", "id").alias("sale_store"))
    )
    known = t.merchants.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    named = requests.withColumns({"customer_name": strip_ws("customer_name"), "name_key": norm("customer_name")})
    reason = (
        F.when(F.col("known").isNull(), "unknown_merchant")
        .when(is_blank("customer_name"), "blank_name")
        .when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), "bad_rating")
        .when(F.col("first_sale").isNull(), "no_purchase")
    )
    store = F.coalesce(_usable_store("location_id"), "sale_store")
    return (
        named.join(known, "user_id", "left")
        .join(buyers, ["user_id", "name_key"], "left")
        .withColumns({"reason": reason, "location_id": store})
        .drop("known", "first_sale", "sale_store")
    )


def merge_reviews(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge submitted reviews into the stored ones, in ``change_id`` order.

    A merchant keeps one review per customer name: the lowest-id review under the
    name takes the rating, comment and time of the last submission, the status 'New'
    and the last store that one named; its id and spelling stay. A name without a
    review gets a new one, with ids in the order in which names first appear.
    Returns (reviews, refused submissions with reason).
    """
    judged = cut_lineage(judge_reviews(t, requests))
    last = F.struct("rating", "comment", F.col("ts").alias("created_at"))
    merged = (
        judged.where(F.col("reason").isNull())
        .groupBy("user_id", "name_key")
        .agg(
            F.min(F.struct("change_id", "customer_name")).alias("first"),
            F.max_by(last, "change_id").alias("last"),
            F.max_by("location_id", F.when(F.col("location_id").isNotNull(), F.col("change_id"))).alias("store"),
        )
    )
    stored = (
        t.store_reviews.select("user_id", norm("customer_name").alias("name_key"), "id")
        .groupBy("user_id", "name_key")
        .agg(F.min("id").alias("id"))
    )
    found = cut_lineage(merged.join(stored, ["user_id", "name_key"], "left"))
    updates = found.where(F.col("id").isNotNull()).select("id", "last", "store")
    new = append_with_ids(
        t.store_reviews, found.where(F.col("id").isNull()).drop("id").withColumn("at", F.col("first.change_id")), ["at"]
    ).select(
        "id", "user_id", F.col("store").alias("location_id"), F.col("first.customer_name").alias("customer_name"),
        "last.rating", "last.comment", F.lit("New").alias("status"), "last.created_at",
    )
    changed = F.col("last").isNotNull()
    updated = t.store_reviews.join(updates, "id", "left").withColumns(
        {c: F.when(changed, F.col("last")[c]).otherwise(F.col(c)) for c in ("rating", "comment", "created_at")}
        | {"status": F.when(changed, "New").otherwise(F.col("status")), "location_id": F.coalesce("store", "location_id")}
    )
    refused = judged.where(F.col("reason").isNotNull())
    return updated.select(t.store_reviews.columns).unionByName(new), refused


def support_queue(messages: DataFrame, merchants: DataFrame) -> DataFrame:
    """Support requests from all merchants with the business name ('Unknown Shop'
    when missing) and an ISO time, newest first across the platform."""
    names = merchants.select(F.col("id").alias("user_id"), "business_name")
    rows = messages.join(names, "user_id", "left").withColumn(
        "business_name", F.coalesce("business_name", F.lit("Unknown Shop"))
    )
    ranked = rank_within(rows, [], newest_first(), hour_slice("created_at", descending=True))
    return ranked.withColumn("created_at_iso", F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))

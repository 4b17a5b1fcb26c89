"""Ordered change feeds: inserts, updates and deletes of single rows.

Each change is judged on the state that the changes before it left. Whether a
change is accepted depends only on its own values and on whether its row (and,
for products, the store) exists at that moment, never on stored values. So no
row's changes are replayed one after the other: the lifetimes of rows follow from
minima, their final values from maxima over the accepted changes, and a row that
most changes name is as cheap as any other.

``change_id`` gives the order and may be a number or a struct such as (time, id).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_blank, strip_ws
from tillroll.operators.campaigns import append_with_ids
from tillroll.operators.maintenance import NON_NEGATIVE, REQUIRED_TEXT, delete_products, delete_stores
from tillroll.session import cut_lineage
from tillroll.sources.tables import Tables


class Rules(NamedTuple):
    """What a feed may do to a table.

    An update replaces the columns ``replaced`` as a whole; in ``kept`` a NULL
    leaves the stored value. ``trimmed`` columns are stored without outer white
    space, and ``defaults`` fill what an insert leaves out.
    """

    actions: tuple[str, ...]
    replaced: tuple[str, ...] = ()
    kept: tuple[str, ...] = ()
    trimmed: tuple[str, ...] = ()
    defaults: dict[str, str] = {}


EDITABLE = ("insert", "update", "delete")
CONTACTS = ("address", "phone", "email", "manager")
RULES = {
    "stores": Rules(EDITABLE, kept=("name", *CONTACTS), trimmed=("name",), defaults=dict.fromkeys(CONTACTS, "")),
    "products": Rules(EDITABLE, replaced=("location_id", "name", "sku", "stock", "price", "buying_price")),
    "staff": Rules(
        EDITABLE, ("name", "role", "salary", "email", "phone"), ("status",), ("name", "role"), {"status": "Active"}
    ),
    "expenses": Rules(EDITABLE, replaced=("category", "amount", "description"), trimmed=("category",)),
    "store_reviews": Rules(
        ("update", "resolve", "delete"), kept=("customer_name", "rating", "comment", "status")
    ),
    "campaigns": Rules(("update",), kept=("status",)),
}


def broken_rule(table: str) -> Column:
    """The first entry rule that the values of an insert or update break, else NULL."""
    rules, checks = RULES[table], []
    for c in REQUIRED_TEXT.get(table, []):
        # Where an update may leave a column out, only a given value can be blank.
        left_out = F.col(c).isNull() & (F.col("op") != "insert") if c in rules.kept else F.lit(False)
        checks.append(F.when(is_blank(c) & ~left_out, F.lit(f"blank_{c}")))
    checks += [F.when(F.col(c) < 0, F.lit(f"negative_{c}")) for c in NON_NEGATIVE.get(table, [])]
    if table == "store_reviews":
        checks.append(F.when(~F.col("rating").between(1, 5), F.lit("bad_rating")))
    if table == "campaigns":
        known = F.coalesce(F.col("status").isin("active", "stopped"), F.lit(False))
        checks.append(F.when(~known, F.lit("bad_status")))
    return F.when(F.col("op").isin("insert", "update"), F.coalesce(*checks, F.lit(None)))


class Outcome(NamedTuple):
    """A table after its changes, every change with its reason if refused, and the
    lifetime of each row: id, owner, born and died (change ids, NULL if not in the feed)."""

    table: DataFrame
    judged: DataFrame
    lives: DataFrame


def lifetimes(current: DataFrame, like: DataFrame) -> DataFrame:
    """The rows of a table that no change has created or deleted."""
    never = F.lit(None).cast(like.schema["change_id"].dataType)
    return current.select("id", F.col("user_id").alias("owner"), never.alias("born"), never.alias("died"))


def store_closures(placed: DataFrame, stores: DataFrame) -> DataFrame:
    """When products lose their store: id and died.

    ``placed`` has a row for each store a product was put into: id, location_id and
    change_id (NULL: from the start). A product goes with the first store that
    closes while the product is in it.
    """
    closed = stores.where(F.col("died").isNotNull()).select(F.col("id").alias("location_id"), "died")
    at_risk = placed.join(closed, "location_id").select("id", F.col("location_id").alias("closing"), "died").distinct()
    before = F.col("change_id").isNull() | (F.col("change_id") < F.col("died"))
    return (
        at_risk.join(placed, "id")
        .where(before)
        .groupBy("id", "closing", "died")
        .agg(F.max(F.struct("change_id", "location_id")).alias("last"))
        .where(F.col("last.location_id") == F.col("closing"))
        .groupBy("id")
        .agg(F.min("died").alias("closed"))
    )


def fold_changes(current: DataFrame, table: str, changes: DataFrame, stores: DataFrame | None = None) -> Outcome:
    """Apply ``changes`` (change_id, op, user_id, id and the table's columns) to a table.

    Inserted rows get the next ids in change order; later changes may name them.
    Products need ``stores``, the lifetimes of stores, and only fit into a store of
    their merchant that is open at that moment.
    """
    rules = RULES[table]
    # A column that is trimmed when stored may be given with outer white space.
    changes = changes.withColumns({c: strip_ws(c) for c in rules.trimmed})
    if stores is not None:
        opened = stores.select(
            F.col("id").alias("location_id"), F.col("owner").alias("__of"), F.col("born").alias("__from"),
            F.col("died").alias("__to"),
        )
        open_then = (
            (F.col("__of") == F.col("user_id"))
            & (F.col("__from").isNull() | (F.col("change_id") > F.col("__from")))
            & (F.col("__to").isNull() | (F.col("change_id") < F.col("__to")))
        )
        no_store = F.when((F.col("op") != "delete") & ~F.coalesce(open_then, F.lit(False)), F.lit("bad_store"))
        changes = changes.join(opened, "location_id", "left").withColumn(
            "__broken", F.coalesce(broken_rule(table), no_store)
        ).drop("__of", "__from", "__to")
    else:
        changes = changes.withColumn("__broken", broken_rule(table))
    allowed = F.coalesce(F.col("op").isin(*rules.actions), F.lit(False))
    changes = cut_lineage(changes.withColumn("__broken", F.when(~allowed, F.lit("unknown_op")).otherwise(F.col("__broken"))))

    is_insert = allowed & (F.col("op") == "insert")
    accepted_inserts = changes.where(is_insert & F.col("__broken").isNull()).drop("id")
    inserted = append_with_ids(current, accepted_inserts, ["change_id"])
    lives = lifetimes(current, changes).unionByName(
        inserted.select("id", F.col("user_id").alias("owner"), F.col("change_id").alias("born"),
                        F.lit(None).cast(changes.schema["change_id"].dataType).alias("died"))
    )
    others = changes.where(~is_insert).join(lives.drop("died"), "id", "left")
    absent = F.col("owner").isNull() | (F.col("change_id") < F.col("born"))
    others = cut_lineage(
        others.withColumn(
            "__absent",
            F.when(absent, F.lit("unknown_id")).when(F.col("owner") != F.col("user_id"), F.lit("foreign_id")),
        )
    )
    able = others.where(F.col("__absent").isNull() & F.col("__broken").isNull())
    ends = able.where(F.col("op") == "delete").groupBy("id").agg(F.min("change_id").alias("died"))
    if stores is not None:
        placed = (
            lifetimes(current, changes).join(current.select("id", "location_id"), "id")
            .select("id", "location_id", F.col("born").alias("change_id"))
            .unionByName(inserted.select("id", "location_id", "change_id"))
            .unionByName(able.where(F.col("op") == "update").select("id", "location_id", "change_id"))
        )
        ends = ends.join(store_closures(placed, stores), "id", "full").select(
            "id", F.least("died", "closed").alias("died")
        )
    ends = cut_lineage(ends)
    others = others.join(ends, "id", "left")
    gone = F.when(F.col("change_id") > F.col("died"), F.lit("deleted"))
    unknown = F.when(F.col("__broken") == "unknown_op", F.col("__broken"))
    others = others.withColumn("reason", F.coalesce(unknown, "__absent", gone, "__broken"))
    columns = ["change_id", "op", "id", "user_id", "reason"]
    judged = others.select(columns).unionByName(changes.where(is_insert).withColumn("reason", F.col("__broken")).select(columns))

    edits = others.where(F.col("reason").isNull() & F.col("op").isin("update", "resolve"))
    if "resolve" in rules.actions:
        closing = F.when(F.col("op") == "resolve", F.coalesce("status", F.lit("Resolved"))).otherwise(F.col("status"))
        edits = edits.withColumn("status", closing)
        for c in rules.kept:
            if c != "status":
                edits = edits.withColumn(c, F.when(F.col("op") == "update", F.col(c)))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("change_id"))).alias(f"__{c}") for c in rules.kept]
    if rules.replaced:
        latest.append(F.max_by(F.struct(*rules.replaced), "change_id").alias("__whole"))
    patches = edits.groupBy("id").agg(*latest)

    def new_value(c: str) -> Column:
        if c in rules.kept:
            return F.coalesce(f"__{c}", c)
        if c in rules.replaced:
            return F.when(F.col("__whole").isNotNull(), F.col("__whole")[c]).otherwise(F.col(c))
        return F.col(c)

    def first_value(c: str) -> Column:
        value = F.col(c) if c in inserted.columns else F.lit(None)
        value = F.coalesce(value, F.lit(rules.defaults[c])) if c in rules.defaults else value
        return value.cast(current.schema[c].dataType).alias(c)

    rows = current.unionByName(inserted.select(*map(first_value, current.columns)))
    left = rows.join(ends.where(F.col("died").isNotNull()), "id", "left_anti").join(patches, "id", "left")
    table_after = left.select(*(new_value(c).cast(current.schema[c].dataType).alias(c) for c in current.columns))
    return Outcome(table_after, judged, lives.drop("died").join(ends, "id", "left"))


def refusals(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull())


def apply_changes(t: Tables, table: str, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One table after its changes, and the refused changes with their reason."""
    stores = lifetimes(t.stores, changes) if table == "products" else None
    outcome = fold_changes(getattr(t, table), table, changes, stores)
    return outcome.table, refusals(outcome.judged)


def apply_all_changes(t: Tables, feeds: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply change feeds for several tables that share one order.

    A deleted store takes its products, its invoices and their lines; a deleted
    product takes its lines (invoice totals stay). Returns the changed tables,
    those that deletes reach included, and all refused changes with table_name.
    """
    outcomes: dict[str, Outcome] = {}
    for name in sorted(feeds, key=lambda name: name != "stores"):
        stores = None
        if name == "products":
            stores = outcomes["stores"].lives if "stores" in outcomes else lifetimes(t.stores, feeds[name])
        outcomes[name] = fold_changes(getattr(t, name), name, feeds[name], stores)
    refused = None
    for name, outcome in outcomes.items():
        bad = refusals(outcome.judged).withColumn("table_name", F.lit(name))
        refused = bad if refused is None else refused.unionByName(bad)
    tables = {name: outcome.table for name, outcome in outcomes.items()}
    after = t.replace(**tables)
    for name, cascade in (("products", delete_products), ("stores", delete_stores)):
        if name in outcomes:
            done = outcomes[name].judged.where((F.col("op") == "delete") & F.col("reason").isNull())
            reached = cascade(after, done.select("id"))
            after = after.replace(**reached)
            tables.update(reached)
    return tables, refused

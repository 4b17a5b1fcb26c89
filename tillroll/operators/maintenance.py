"""Table maintenance: referential clean-up, purges, voids, edits and flags.

Every operator takes the current tables and a request list (ids, e-mails,
edits or changes as a DataFrame) and returns new versions of the tables it
touches; publishing them is the caller's job. Parents are always decided
before children, with semi and anti joins on ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_blank, norm, strip_ws
from tillroll.session import cut_lineage, worked_out
from tillroll.sources.schemas import BASE_TABLES, SCHEMAS
from tillroll.sources.tables import Tables


def _keep_if_parent(df: DataFrame, col: str, parent: DataFrame, nullable: bool) -> DataFrame:
    """Rows whose ``col`` names a row of ``parent`` (ids); NULL passes when ``nullable``."""
    ids = parent.select(F.col("id").alias(col)).distinct().withColumn("__parent", F.lit(True))
    joined = df.join(ids, col, "left")
    ok = F.col("__parent").isNotNull()
    if nullable:
        ok = ok | F.col(col).isNull()
    return joined.filter(ok).select(*df.columns)


def prune_orphans(t: Tables, settle_all=None) -> dict[str, DataFrame]:
    """Tables keeping only rows whose non-NULL references name surviving parents.

    Parents are decided first, level by level. ``settle_all(tables)`` is
    called with each level's tables as soon as they are decided and returns
    the DataFrames their children are checked against; a job passes a
    function that writes the level and reads it back, so no parent is
    recomputed for each child.
    """
    settle_all = settle_all or (lambda tables: tables)
    out = settle_all({"merchants": t.merchants})
    m = out["merchants"]
    out.update(settle_all({
        name: _keep_if_parent(getattr(t, name), "user_id", m, True)
        for name in ("stores", "campaigns", "staff", "expenses")
    }))
    out.update(settle_all({
        name: _keep_if_parent(_keep_if_parent(getattr(t, name), "user_id", m, True), "location_id", out["stores"], True)
        for name in ("products", "invoices", "store_reviews")
    }))
    lines = _keep_if_parent(t.invoice_lines, "sale_id", out["invoices"], True)
    invitees = _keep_if_parent(t.campaign_invitees, "campaign_id", out["campaigns"], True)
    out.update(settle_all({
        "invoice_lines": _keep_if_parent(lines, "product_id", out["products"], True),
        "campaign_invitees": _keep_if_parent(invitees, "sale_id", out["invoices"], True),
    }))
    return out


def purge_merchants(t: Tables, merchant_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove merchants (``merchant_ids.id``) and everything they own.

    Owned rows go by user_id; lines go with their invoices and invitee rows
    with their campaigns. Lines of surviving invoices naming a removed product,
    and invitee rows naming a removed invoice, stay."""
    gone = merchant_ids.select(F.col("id").alias("user_id")).distinct()

    def drop_owned(df: DataFrame) -> DataFrame:
        return df.join(gone, "user_id", "left_anti")

    invoices = drop_owned(t.invoices)
    campaigns = drop_owned(t.campaigns)
    removed_sales = t.invoices.join(gone, "user_id", "left_semi").select(F.col("id").alias("sale_id"))
    removed_camps = t.campaigns.join(gone, "user_id", "left_semi").select(F.col("id").alias("campaign_id"))
    return {
        "merchants": t.merchants.join(merchant_ids.select("id"), "id", "left_anti"),
        "stores": drop_owned(t.stores), "products": drop_owned(t.products), "campaigns": campaigns,
        "staff": drop_owned(t.staff), "expenses": drop_owned(t.expenses), "invoices": invoices,
        "invoice_lines": t.invoice_lines.join(removed_sales, "sale_id", "left_anti"),
        "store_reviews": drop_owned(t.store_reviews),
        "campaign_invitees": t.campaign_invitees.join(removed_camps, "campaign_id", "left_anti"),
    }


def rejected_merchants(merchants: DataFrame) -> DataFrame:
    """Merchants whose status is exactly 'rejected'."""
    return merchants.filter(F.col("status") == "rejected").select("id")


# Entry rules per table: required text columns, numbers that may not be negative.
REQUIRED_TEXT = {
    "merchants": ["email", "business_name", "industry"],
    "stores": ["name"],
    "products": ["name"],
    "staff": ["name", "role"],
    "store_reviews": ["customer_name"],
    "expenses": ["category"],
    "invoice_lines": [],
}
NON_NEGATIVE = {
    "products": ["stock", "price", "buying_price"],
    "staff": ["salary"],
    "expenses": ["amount"],
    "invoice_lines": ["amount"],
}
VALID_EMAIL = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"


def record_problems(t: Tables, table: str) -> DataFrame:
    """The table with an added ``reasons`` array: every entry rule the row breaks."""
    df = getattr(t, table)
    checks = [F.when(is_blank(c), F.lit(f"blank_{c}")) for c in REQUIRED_TEXT.get(table, [])]
    checks += [F.when(F.col(c) < 0, F.lit(f"negative_{c}")) for c in NON_NEGATIVE.get(table, [])]
    if table == "store_reviews":
        checks.append(F.when((F.col("rating") < 1) | (F.col("rating") > 5), F.lit("bad_rating")))
    if table == "invoice_lines":
        checks.append(F.when(F.col("quantity") < 1, F.lit("bad_quantity")))
    if table == "merchants":
        email = strip_ws("email")
        checks.append(F.when(~is_blank("email") & ~email.rlike(VALID_EMAIL), F.lit("bad_email")))
        key = norm("email")
        dups = (
            df.filter(~is_blank("email")).groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1).select("__key", F.lit(True).alias("__dup"))
        )
        df = df.withColumn("__key", key).join(dups, "__key", "left")
        checks.append(F.when(F.col("__dup") & ~is_blank("email"), F.lit("dup_email")))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda r: r.isNotNull())))
    return df.withColumn("reasons", reasons).select(*getattr(t, table).columns, "reasons")


VALIDATED_TABLES = ["merchants", "stores", "products", "invoice_lines", "store_reviews", "staff", "expenses"]


def validate_records(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split each checked table into valid rows and refused rows.

    Returns valid rows per table and one DataFrame of refused rows:
    table_name, id, reasons (distinct codes, ascending)."""
    valid, refused = {}, None
    for table in VALIDATED_TABLES:
        checked = record_problems(t, table)
        valid[table] = checked.filter(F.size("reasons") == 0).drop("reasons")
        bad = checked.filter(F.size("reasons") > 0).select(F.lit(table).alias("table_name"), "id", "reasons")
        refused = bad if refused is None else refused.unionByName(bad)
    return valid, refused


def void_sales(t: Tables, sale_ids: DataFrame) -> dict[str, DataFrame]:
    """Delete the listed invoices (``sale_ids.id``) with their lines and put their
    quantities back on products that still exist under the invoice's merchant.

    Returns invoices, invoice_lines and products after the void, and
    ``restock``: product_id, stock_before, returned, stock_after."""
    voided = worked_out(t.invoices.join(sale_ids.select("id").distinct(), "id", "left_semi").select("id", "user_id"))
    owners = voided.select(F.col("id").alias("sale_id"), F.col("user_id"))
    lines = t.invoice_lines.join(owners, "sale_id")
    catalogue = t.products.select(F.col("id").alias("product_id"), "user_id", F.col("stock").alias("stored"))
    returned = (
        lines.join(catalogue, ["product_id", "user_id"])
        .groupBy("product_id")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("returned"), F.max("stored").alias("stored"))
    )
    restock = returned.select(
        "product_id", F.coalesce("stored", F.lit(0)).cast("int").alias("stock_before"), "returned",
        (F.coalesce("stored", F.lit(0)) + F.col("returned")).cast("bigint").alias("stock_after"),
    )
    products = t.products.join(
        restock.select(F.col("product_id").alias("id"), "stock_after"), "id", "left"
    ).withColumn(
        "stock", F.when(F.col("stock_after").isNotNull(), F.col("stock_after").cast("int")).otherwise(F.col("stock"))
    ).select(*t.products.columns)
    return {
        "invoices": t.invoices.join(voided.select("id"), "id", "left_anti"),
        "invoice_lines": t.invoice_lines.join(owners.select("sale_id"), "sale_id", "left_anti"),
        "products": products,
        "restock": restock,
    }


def erase_customers(t: Tables, customers: DataFrame) -> dict[str, DataFrame]:
    """Void every invoice of the named customers (``customers``: user_id, email,
    matched trimmed and case-insensitively) with restock. A blank e-mail names nobody.
    Their reviews and invitee rows remain, so this is not a privacy erasure."""
    keys = customers.where(~is_blank("email")).select("user_id", norm("email").alias("__key")).distinct()
    sales = t.invoices.withColumn("__key", norm("customer_email")).join(keys, ["user_id", "__key"], "left_semi")
    return void_sales(t, sales.select("id"))


def delete_products(t: Tables, product_ids: DataFrame) -> dict[str, DataFrame]:
    """Drop products and their lines; invoice totals stay as they are."""
    ids = worked_out(product_ids.select("id").distinct())
    return {
        "products": t.products.join(ids, "id", "left_anti"),
        "invoice_lines": t.invoice_lines.join(ids.withColumnRenamed("id", "product_id"), "product_id", "left_anti"),
    }


def delete_stores(t: Tables, store_ids: DataFrame) -> dict[str, DataFrame]:
    """Drop stores with their products, their invoices and those invoices'
    lines, without restock. Lines of surviving invoices that name a dropped
    product stay, as do reviews and invitee rows that point at dropped rows."""
    ids = worked_out(store_ids.select(F.col("id").alias("location_id")).distinct())
    gone_sales = t.invoices.join(ids, "location_id", "left_semi").select(F.col("id").alias("sale_id"))
    return {
        "stores": t.stores.join(ids.withColumnRenamed("location_id", "id"), "id", "left_anti"),
        "products": t.products.join(ids, "location_id", "left_anti"),
        "invoices": t.invoices.join(ids, "location_id", "left_anti"),
        "invoice_lines": t.invoice_lines.join(gone_sales, "sale_id", "left_anti"),
    }


def amend_sales(t: Tables, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply invoice edits (edit_id, user_id, sale_id, customer_name,
    customer_email, customer_phone, location_id) in edit_id order.

    Non-NULL contact fields replace the stored ones; a new store must belong
    to the merchant and refreshes the stored label. Amount and stock never
    change. Returns (invoices, refused edits with reason)."""
    owners = t.invoices.select(F.col("id").alias("sale_id"), F.col("user_id").alias("owner"))
    stores = t.stores.select(F.col("id").alias("location_id"), F.col("user_id").alias("store_user"), F.col("name").alias("store_name"))
    e = edits.join(owners, "sale_id", "left").join(stores, "location_id", "left")
    reason = (
        F.when(F.col("owner").isNull() | (F.col("owner") != F.col("user_id")), F.lit("unknown_sale"))
        .when(F.col("location_id").isNotNull() & ~F.coalesce(F.col("store_user") == F.col("user_id"), F.lit(False)), F.lit("bad_store"))
    )
    e = cut_lineage(e.withColumn("reason", reason))
    ok = e.filter(F.col("reason").isNull())

    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("edit_id"))).alias("new_" + c)

    patch = ok.groupBy("sale_id").agg(
        latest("customer_name"), latest("customer_email"), latest("customer_phone"), latest("location_id"),
        F.max_by("store_name", F.when(F.col("location_id").isNotNull(), F.col("edit_id"))).alias("new_location"),
    )
    j = t.invoices.join(patch.withColumnRenamed("sale_id", "id"), "id", "left")
    out = j.select(
        *[
            F.coalesce(F.col("new_" + c), F.col(c)).alias(c) if c in ("customer_name", "customer_email", "customer_phone", "location_id")
            else (F.when(F.col("new_location_id").isNotNull(), F.col("new_location")).otherwise(F.col("location")).alias("location")
                  if c == "location" else F.col(c))
            for c in t.invoices.columns
        ]
    )
    refused = e.filter(F.col("reason").isNotNull()).select("edit_id", "sale_id", "reason")
    return out, refused


PATCHED = {"name": "customer_name", "email": "customer_email", "phone": "customer_phone", "address": "customer_address"}


def chain_edits(edits: DataFrame) -> DataFrame:
    """Each customer edit with its key (the old e-mail) and ``next``: the first later edit
    of the same merchant that names the e-mail the customer has after this one."""
    key = norm("old_email")
    steps = edits.withColumns({"key": key, "becomes": F.coalesce(norm("email"), key)})
    # Latest first, so that what lies behind a row is what comes after it in time. An
    # edit's own departure stands behind its arrival and can't be found by it.
    arrivals = steps.select("user_id", F.col("becomes").alias("key"), "edit_id", F.lit(False).alias("leaves"))
    departures = steps.select("user_id", "key", "edit_id", F.lit(True).alias("leaves"))
    later = Window.partitionBy("user_id", "key").orderBy(F.col("edit_id").desc(), "leaves")
    following = F.last(F.when(F.col("leaves"), F.col("edit_id")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, -1)
    )
    found = arrivals.unionByName(departures).withColumn("next", following).where(~F.col("leaves"))
    return steps.drop("becomes").join(found.select("edit_id", "next"), "edit_id")


def follow_edits(edits: DataFrame, present: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What becomes of each customer that ``edits`` name, following e-mail changes.

    ``present`` has the customers with invoices: user_id and key. Returns one patch per
    user_id and key, with the last value given for each column, and the edits that
    found no customer. Every round doubles the number of edits a customer is followed
    through, so a chain of a million edits takes twenty rounds.
    """
    columns = list(PATCHED)
    chained = chain_edits(edits.where(~is_blank("old_email")))
    first = chained.groupBy("user_id", "key").agg(F.min("edit_id").alias("edit_id"))
    entered = first.join(present, ["user_id", "key"], "left_semi").select("edit_id", F.lit(True).alias("reached"))
    nodes = chained.join(entered, "edit_id", "left").select("edit_id", "next", "reached", *columns)
    while True:
        nodes = cut_lineage(nodes)
        going = nodes.where(F.col("next").isNotNull())
        if going.isEmpty():
            break
        ahead = nodes.select(
            F.col("edit_id").alias("next"), F.col("next").alias("__next"), *(F.col(c).alias(f"__{c}") for c in columns)
        )
        visited = going.where("reached").select(F.col("next").alias("edit_id"), F.lit(True).alias("__reached")).distinct()
        nodes = (
            nodes.join(ahead, "next", "left").join(visited, "edit_id", "left")
            .select("edit_id", F.col("__next").alias("next"), F.coalesce("reached", "__reached").alias("reached"),
                    *(F.coalesce(f"__{c}", c).alias(c) for c in columns))
        )
    patches = first.join(nodes.where("reached"), "edit_id").select("user_id", "key", *columns)
    lost = edits.join(nodes.where("reached"), "edit_id", "left_anti")
    reason = F.when(is_blank("old_email"), "blank_email").otherwise("unknown_customer")
    return patches, lost.withColumn("reason", reason)


def edit_customers(t: Tables, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply customer edits (edit_id, user_id, old_email, name, email, phone, address) in
    edit_id order to every invoice of the merchant whose e-mail is old_email at that
    moment, trimmed and case-insensitively. Given fields replace the stored ones.

    An edit that gives a customer another one's e-mail merges the two, and later edits
    find both there. Returns (invoices, refused edits with reason)."""
    invoices = t.invoices.withColumn("key", norm("customer_email"))
    patches, refused = follow_edits(edits, invoices.select("user_id", "key").distinct())
    given = patches.select("user_id", "key", *(F.col(c).alias(f"__{c}") for c in PATCHED))
    edited = invoices.join(given, ["user_id", "key"], "left").withColumns(
        {column: F.coalesce(f"__{c}", column) for c, column in PATCHED.items()}
    )
    return edited.select(t.invoices.columns), refused


def rewrite_customers(t: Tables, edits: DataFrame) -> DataFrame:
    """The invoices after :func:`edit_customers`."""
    return edit_customers(t, edits)[0]


# The ten feature modules, in display order.
ALL_MODULES = ["Overview", "Analytics", "Sales", "Inventory", "Reviews", "CRM", "Customers", "Inbox", "Operations", "Settings"]
# Always on; toggles for them are refused.
ALWAYS_ON = ["Overview", "Settings"]
# On unless toggled off, whatever the answers.
DEFAULT_ON = ["Inbox", "Operations"]
# On only when the onboarding answer is exactly 'yes'.
ANSWERED_MODULES = [m for m in ALL_MODULES if m not in ALWAYS_ON + DEFAULT_ON]


def answered_flags(merchants: DataFrame, answers: DataFrame) -> DataFrame:
    """Each merchant's flags before any toggle: user_id, module_name, is_active, since.

    The last answers of a merchant count; ``since`` is their place in the feed, if they have one."""
    ordered = answers if "toggle_id" in answers.columns else answers.withColumn("toggle_id", F.lit(None).cast("long"))
    given = F.struct("toggle_id", "answers_json")
    last = ordered.groupBy("user_id").agg(F.max(given).alias("last")).select(
        "user_id", F.from_json("last.answers_json", "map<string,string>").alias("given"), F.lit(True).alias("answered"),
        F.col("last.toggle_id").alias("since"),
    )
    said_yes = F.coalesce(F.col("given")[F.col("module_name")] == "yes", F.lit(False))
    on = F.col("answered").isNull() | ~F.col("module_name").isin(ANSWERED_MODULES) | said_yes
    modules = F.explode(F.array(*map(F.lit, ALL_MODULES))).alias("module_name")
    every = merchants.select(F.col("id").alias("user_id"), modules).join(last, "user_id", "left")
    return every.select("user_id", "module_name", on.alias("is_active"), "since")


def module_flags(merchants: DataFrame, answers: DataFrame, toggles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each merchant's ten feature flags from onboarding answers and toggles.

    ``answers``: user_id, answers_json (an object of module name to answer) and, if
    merchants answer more than once, toggle_id. A module answered exactly 'yes' is on,
    any other answer off; Overview and Settings are always on and refuse toggles; Inbox
    and Operations start on. A merchant without answers gets all ten on. ``toggles``:
    toggle_id, user_id, module_name, is_active (NULL reads as false); the latest toggle
    per module wins. New answers reset all flags, so toggles before them no longer count.
    Returns (user_id, module_name, is_active) and refused toggles.
    """
    known = merchants.select(F.col("id").alias("user_id"), F.lit(True).alias("__known"))
    refused_rule = (
        F.when(F.col("__known").isNull(), F.lit("unknown_merchant"))
        .when(F.col("module_name").isin(ALWAYS_ON), F.lit("always_on"))
        .when(~F.coalesce(F.col("module_name").isin(ALL_MODULES), F.lit(False)), F.lit("unknown_module"))
    )
    judged = toggles.join(known, "user_id", "left").withColumn("reason", refused_rule).drop("__known")
    latest = (
        judged.filter(F.col("reason").isNull())
        .groupBy("user_id", "module_name")
        .agg(F.max(F.struct("toggle_id", F.coalesce("is_active", F.lit(False)).alias("is_active"))).alias("toggled"))
    )
    base = answered_flags(merchants, answers)
    counts = F.col("since").isNull() | (F.col("toggled.toggle_id") > F.col("since"))
    flags = base.join(latest, ["user_id", "module_name"], "left").select(
        "user_id", "module_name",
        F.when(counts & F.col("toggled").isNotNull(), F.col("toggled.is_active")).otherwise(F.col("is_active")).alias("is_active"),
    )
    return flags, judged.filter(F.col("reason").isNotNull())


# Columns added by later schema versions and the value old rows get.
ADDED_COLUMNS = {
    "invoices": {"customer_address": None},
    "campaigns": {"start_date": None, "end_date": None, "status": "active"},
}
OPTIONAL_TABLES = ["staff", "expenses"]


def conform_legacy_extract(spark, extract: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bring an older extract to the current schema.

    Missing columns are added with their defaults (NULL, or 'active' for
    campaign status), columns are cast to the declared types, and missing
    staff or expense tables are created empty. Returns the conformed tables
    and a report: table_name, rows, added_columns."""
    out, report = {}, []
    for name in BASE_TABLES:
        schema = SCHEMAS[name]
        if name not in extract:
            if name not in OPTIONAL_TABLES:
                raise ValueError(f"extract has no {name} table")
            out[name] = spark.createDataFrame([], schema)
            report.append((name, [f.name for f in schema.fields], True))
            continue
        df = extract[name]
        added = [f.name for f in schema.fields if f.name not in df.columns]
        defaults = ADDED_COLUMNS.get(name, {})
        out[name] = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
        report.append((name, added, False))
    return out, report

"""Jobs that carry out the requests merchants and their customers send.

The feed ``back_office_requests`` holds requests of several kinds. Those of one kind
are carried out in the order of their time and id, repeated deliveries once. Each job
publishes the tables it changed, with the refused requests and their reason, as one
snapshot; run again on the same input, it returns what is already published.

``apply_waiting_requests_job`` carries out all kinds that change tables. Its snapshot
also says which requests it has dealt with, and a later run on that snapshot leaves
those out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_blank, norm
from tillroll.operators import changes, maintenance, reviews
from tillroll.operators.campaigns import distinct_requests
from tillroll.plans.jobs import job_folder, publish_once, read_tables_at, snapshot_id, table_counts
from tillroll.session import cut_lineage, run_dir
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.snapshot import exists, settled_all_in
from tillroll.sources.tables import Tables, load_tables, table_path

FEED = "back_office_requests"
#: The column that names the changed row, for each table of a row change.
ROW_IDS = {
    "stores": "store_id", "products": "product_id", "staff": "staff_id", "expenses": "expense_id",
    "store_reviews": "review_id", "campaigns": "campaign_id",
}
Step = tuple[dict[str, DataFrame], DataFrame]


def in_place(feed: DataFrame) -> DataFrame:
    """The requests, each once, with their place in the feed as ``change_id``."""
    return distinct_requests(feed).withColumn("change_id", F.struct("ts", "request_id"))


def of_kind(feed: DataFrame, kind: str) -> DataFrame:
    """The requests of one kind, each once, with their place in the feed."""
    return in_place(feed.where(F.col("kind") == kind))


def row_feed(requests: DataFrame, table: str, t: Tables) -> DataFrame:
    """Row changes of one table with that table's columns; new rows date from their request."""
    columns = [c for c in getattr(t, table).columns if c not in ("id", "user_id")]
    dated = requests.withColumns({"created_at": F.col("ts"), "date": F.col("ts")})
    return dated.where(F.col("table_name") == table).select(
        "change_id", F.col("action").alias("op"), "user_id", F.col(ROW_IDS[table]).alias("id"),
        *(c for c in columns if c in dated.columns),
    )


def change_rows(t: Tables, requests: DataFrame) -> Step:
    tables, refused = changes.apply_all_changes(t, {table: row_feed(requests, table, t) for table in ROW_IDS})
    known = F.coalesce(F.col("table_name").isin(*ROW_IDS), F.lit(False))
    nowhere = requests.where(~known).select("change_id", F.lit("unknown_table").alias("reason"))
    return tables, refused.select("change_id", "reason").unionByName(nowhere)


def take_reviews(t: Tables, requests: DataFrame) -> Step:
    merged, refused = reviews.merge_reviews(t, requests)
    return {"store_reviews": merged}, refused


def edit_sales(t: Tables, requests: DataFrame) -> Step:
    invoices, refused = maintenance.amend_sales(t, requests.withColumnRenamed("change_id", "edit_id"))
    return {"invoices": invoices}, refused.withColumnRenamed("edit_id", "change_id")


def edit_customers(t: Tables, requests: DataFrame) -> Step:
    invoices, refused = maintenance.edit_customers(t, requests.withColumnRenamed("change_id", "edit_id"))
    return {"invoices": invoices}, refused.withColumnRenamed("edit_id", "change_id")


def erase(t: Tables, requests: DataFrame) -> Step:
    """Void the invoices of the customers named; only the first request for one finds any."""
    customers = t.invoices.select("user_id", norm("customer_email").alias("key")).distinct()
    keyed = requests.withColumn("key", norm("customer_email")).where(~is_blank("customer_email"))
    found = keyed.groupBy("user_id", "key").agg(F.min("change_id").alias("change_id"))
    done = cut_lineage(found.join(customers, ["user_id", "key"], "left_semi"))
    after = maintenance.erase_customers(t, done.withColumnRenamed("key", "email"))
    after.pop("restock")
    reason = F.when(is_blank("customer_email"), "blank_email").otherwise("unknown_customer")
    return after, requests.join(done, "change_id", "left_anti").withColumn("reason", reason)


def delete(t: Tables, requests: DataFrame) -> Step:
    named = F.when(F.col("store_id").isNotNull(), "stores").otherwise("products")
    asked = requests.withColumns({"table_name": named, "action": F.lit("delete")})
    feeds = {table: row_feed(asked, table, t) for table in ("stores", "products")}
    return changes.apply_all_changes(t, feeds)


#: The kinds that change tables, in the order in which they are carried out.
KINDS: dict[str, Callable[[Tables, DataFrame], Step]] = {
    "row_change": change_rows,
    "review": take_reviews,
    "sale_edit": edit_sales,
    "customer_edit": edit_customers,
    "erase": erase,
    "delete": delete,
}
#: The tables that later kinds read again and again. They are written down after a kind
#: changed them; the others are worked out once, when the snapshot is published.
READ_AGAIN = {
    "row_change": ("stores", "products", "store_reviews", "invoices"),
    "sale_edit": ("invoices",),
    "customer_edit": ("invoices",),
    "erase": ("products",),
}


def refused_requests(refused: DataFrame, kind: str) -> DataFrame:
    return refused.select(F.col("change_id.request_id").alias("request_id"), F.lit(kind).alias("kind"), "reason")


def carry_out(spark: SparkSession, root: str, kind: str) -> str:
    """Publish what the requests of one kind change, once for the same input."""

    def build() -> dict[str, DataFrame]:
        t = load_tables(spark, root)
        tables, refused = KINDS[kind](t, of_kind(getattr(t, FEED), kind))
        return {**tables, "refused_requests": refused_requests(refused, kind)}

    return publish_once(spark, job_folder(spark, f"requests-{kind}", root, [*BASE_TABLES, FEED]), build)


def carry_out_all(spark: SparkSession, t: Tables, requests: DataFrame) -> tuple[Tables, DataFrame]:
    """Carry out all kinds, each on the tables the one before left.

    Returns the tables, and every request dealt with: request_id, kind and, if refused, reason."""
    steps = run_dir(spark, "waiting-requests-steps")
    waiting = settled_all_in(spark, steps)({"requests": in_place(requests)})["requests"]
    handled = None
    for kind, step in KINDS.items():
        asked = waiting.where(F.col("kind") == kind)
        tables, refused = step(t, asked)
        reasons = refused_requests(refused, kind).drop("kind")
        dealt_with = asked.select("request_id", "kind").join(reasons, "request_id", "left")
        again = {name: tables[name] for name in READ_AGAIN.get(kind, ())}
        written = settled_all_in(spark, f"{steps}/{kind}")({**again, "handled": dealt_with})
        dealt_with = written.pop("handled")
        handled = dealt_with if handled is None else handled.unionByName(dealt_with)
        t = t.replace(**{**tables, **written})
    return t, handled


def row_counts(spark: SparkSession, root: str, folder: str, names: Sequence[str]) -> DataFrame:
    """table_name, rows_before (under ``root``) and rows_after (in ``folder``)."""
    t = load_tables(spark, root)
    before = table_counts({n: getattr(t, n) for n in names}, "rows_before")
    return before.join(table_counts(read_tables_at(spark, folder, names), "rows_after"), "table_name")


def merge_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge submitted reviews into the stored ones; the whole review table."""
    return spark.read.parquet(table_path(carry_out(spark, root, "review"), "store_reviews"))


def amend_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Edit single invoices; the whole invoice table."""
    return spark.read.parquet(table_path(carry_out(spark, root, "sale_edit"), "invoices"))


def rewrite_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Edit customers on all their invoices; the whole invoice table."""
    return spark.read.parquet(table_path(carry_out(spark, root, "customer_edit"), "invoices"))


def apply_row_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete single rows; table_name, rows_before, rows_after."""
    return row_counts(spark, root, carry_out(spark, root, "row_change"), [*ROW_IDS, "invoices", "invoice_lines"])


def erase_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Void all invoices of customers who ask for it; table_name, rows_before, rows_after."""
    return row_counts(spark, root, carry_out(spark, root, "erase"), ["invoices", "invoice_lines", "products"])


def delete_stores_or_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete stores and products with what hangs on them; table_name, rows_before, rows_after."""
    return row_counts(spark, root, carry_out(spark, root, "delete"), ["stores", "products", "invoices", "invoice_lines"])


def module_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's ten feature flags after all answers and switches."""

    def build() -> dict[str, DataFrame]:
        t = load_tables(spark, root)
        answers, toggles = (
            of_kind(getattr(t, FEED), kind).withColumnRenamed("change_id", "toggle_id")
            for kind in ("onboarding", "toggle")
        )
        flags, refused = maintenance.module_flags(t.merchants, answers, toggles)
        refused = refused_requests(refused.withColumnRenamed("toggle_id", "change_id"), "toggle")
        return {"active_modules": flags, "refused_requests": refused}

    folder = publish_once(spark, job_folder(spark, "module-flags", root, ["merchants", FEED]), build)
    return spark.read.parquet(table_path(folder, "active_modules"))


def support_queue_report(spark: SparkSession, root: str) -> DataFrame:
    """Support requests from all merchants, newest first."""
    t = load_tables(spark, root)
    return reviews.support_queue(t.contact_messages, t.merchants)


def apply_waiting_requests_job(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Carry out every waiting request and publish all ten tables as one new snapshot.

    ``feed`` is the folder of the requests, if they don't lie with the tables. Kinds are
    carried out one after the other, each on the tables the one before left. The snapshot
    lists every request dealt with (``handled_requests``, with the reason if refused); where
    ``root`` is such a snapshot, its requests count as done. Returns table_name,
    rows_before and rows_after.
    """
    feed = feed or root
    folder = job_folder(
        spark, "waiting-requests", root, BASE_TABLES, feed=snapshot_id(spark, feed, [FEED])
    )

    def build() -> dict[str, DataFrame]:
        t = load_tables(spark, root)
        requests = getattr(load_tables(spark, feed), FEED).where(F.col("kind").isin(*KINDS))
        handled = None
        if exists(spark, table_path(root, "handled_requests")):
            handled = spark.read.parquet(table_path(root, "handled_requests"))
            requests = requests.join(handled, "request_id", "left_anti")
        t, dealt_with = carry_out_all(spark, t, requests)
        handled = dealt_with if handled is None else handled.unionByName(dealt_with)
        return {**{name: getattr(t, name) for name in BASE_TABLES}, "handled_requests": handled}

    return row_counts(spark, root, publish_once(spark, folder, build), BASE_TABLES)

"""Jobs that change tables: checkout, visits, audiences, stock allocation,
snapshots and clean-ups.

Each job reads the tables under ``root``, computes the new state and
publishes the changed tables as a snapshot under the session's shared folder
(``spark.checkpoint.dir``), in a folder derived from the job, its parameters,
the version of its rules and every input file. Running a job again on the same input finds its published snapshot
and returns it instead of publishing a second one; in particular the till
and storefront views of a checkout come from one checkout run, so its
bookings are published exactly once. Each job returns its report
(verdicts, counts) as a DataFrame read back from the snapshot.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable, Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exprs, ranking
from tillroll.operators import allocation, campaigns, changes, checkout, maintenance, reviews
from tillroll.session import run_dir
from tillroll.sources.schemas import ALL_TABLES, BASE_TABLES, FEEDS
from tillroll.sources.snapshot import (
    commit,
    new_attempt,
    publish,
    published_path,
    settled_all_in,
    settled_in,
)
from tillroll.sources.tables import load_tables, read_table, table_path


#: Stands for the code that decides what jobs compute: results published under other
#: rules are computed again instead of being returned.
RULES_VERSION = crc32(
    "".join(
        inspect.getsource(module)
        for module in (exprs, ranking, allocation, campaigns, changes, checkout, maintenance, reviews)
    ).encode()
)


def job_folder(
    spark: SparkSession, job: str, root: str, tables: Sequence[str] = ALL_TABLES, **parameters
) -> str:
    """The snapshot folder of ``job`` with ``parameters`` for the ``tables`` under ``root``."""
    settings = f"{RULES_VERSION} {sorted(parameters.items())}"
    source = snapshot_id(spark, root, tables)
    return run_dir(spark, job, hashlib.sha1(f"{source} {settings}".encode()).hexdigest()[:16])


def publish_once(spark: SparkSession, folder: str, build: Callable[[], dict[str, DataFrame]]) -> str:
    """The published attempt of ``folder``; its tables are built only if there is none yet."""
    return published_path(spark, folder) or publish(spark, build(), folder)


def _checkout(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Judge every request, book the accepted ones and publish the verdicts
    with the booking's deltas as one snapshot (once per input)."""
    folder = job_folder(spark, "checkout", root)
    done = published_path(spark, folder)
    if done:
        return done, spark.read.parquet(table_path(done, "verdicts"))
    t = load_tables(spark, root)
    judged, lines, remaining = checkout.judge_checkout(t)
    attempt = new_attempt(folder)
    settle = settled_in(spark, attempt)
    verdicts = settle("verdicts", judged.select("request_id", "ts", "channel", "verdict", "amount"))
    settled_all_in(spark, attempt)(checkout.book_checkout(t, judged, lines, remaining))
    commit(spark, attempt)
    return attempt, verdicts


def till_checkout_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge and book all checkout requests; the till verdicts."""
    _, verdicts = _checkout(spark, root)
    return verdicts.filter(F.col("channel") == "till").select("request_id", "verdict", "amount")


def storefront_checkout_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge and book all checkout requests; the storefront verdicts."""
    _, verdicts = _checkout(spark, root)
    return verdicts.filter(F.col("channel") == "storefront").select("request_id", "verdict", "amount")


def allocate_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Allocate stock to the carts of both channels; writes the stock left."""

    def build() -> dict[str, DataFrame]:
        verdicts, remaining = checkout.allocate_stock(load_tables(spark, root))
        return {"allocation": verdicts, "remaining_stock": remaining}

    folder = publish_once(spark, job_folder(spark, "allocate_stock", root), build)
    return spark.read.parquet(table_path(folder, "allocation"))


def price_carts_job(spark: SparkSession, root: str) -> DataFrame:
    """Price till carts; writes the refused carts with their first failing reason."""
    priced, refused = checkout.price_carts(load_tables(spark, root))
    folder = publish(spark, {"priced_lines": priced, "refused_carts": refused}, job_folder(spark, "price_carts", root))
    return spark.read.parquet(table_path(folder, "priced_lines"))


def apply_promo_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Record coupon-link visits; writes the invitee table and refused visits."""
    updated, refused = campaigns.apply_promo_visits(load_tables(spark, root))
    folder = publish(spark, {"campaign_invitees": updated, "refused_visits": refused}, job_folder(spark, "promo_visits", root))
    return spark.read.parquet(table_path(folder, "campaign_invitees"))


def build_segment_audiences_job(spark: SparkSession, root: str) -> DataFrame:
    """Build invitee rows from campaign segments and append them with new ids.

    The snapshot holds the appended rows only (``new_invitees``); the invitee
    table after the job is the stored one plus those rows."""
    folder = job_folder(spark, "audiences", root)
    done = published_path(spark, folder)
    if done:
        return spark.read.parquet(table_path(done, "new_invitees")).select(
            "campaign_id", "customer_email", "clicked", "converted"
        )
    t = load_tables(spark, root)
    new = campaigns.build_segment_audiences(t)
    numbered = campaigns.append_with_ids(
        t.campaign_invitees, new, ["campaign_id", "customer_email"]
    ).select("id", "campaign_id", "customer_email", "clicked", F.lit(None).cast("timestamp_ntz").alias("clicked_at"),
             "converted", F.lit(None).cast("bigint").alias("sale_id"))
    attempt = new_attempt(folder)
    new_rows = settled_in(spark, attempt)("new_invitees", numbered)
    commit(spark, attempt)
    return new_rows.select(
        "campaign_id", "customer_email", "clicked", "converted"
    )


def table_counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    """One row per table with its row count, computed in a single job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(column)).withColumn("table_name", F.lit(name))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", column)


def read_tables_at(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(table_path(folder, n)) for n in names}


def snapshot_id(spark: SparkSession, root: str, tables: Sequence[str] = ALL_TABLES) -> str:
    """An id of the ``tables`` under ``root``, from the path, length and time of every part file.

    The files are looked up by Spark's tasks, which do not read their content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([table_path(root, name) for name in tables])
    )
    marks = [F.xxhash64(F.lit(seed), "path", "length", "modificationTime").cast("decimal(38,0)") for seed in (1, 2)]
    found = files.agg(F.count(F.lit(1)), *(F.sum(mark) for mark in marks)).first()
    return hashlib.sha1(f"{root} {[*map(str, found)]}".encode()).hexdigest()[:16]


# Tables written in time order within each file, so Parquet row-group
# statistics let date-bounded reports skip most of a long history.
TIME_ORDER = {
    "invoices": "timestamp", "expenses": "date", "store_reviews": "created_at",
    "checkout_requests": "ts", "promo_visits": "ts",
}


def load_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Read all twelve tables under their declared schemas (a mismatch fails the
    job), keep one copy per request_id in the feeds, and publish a snapshot.
    Values are written unchanged; time-keyed tables are written in time order
    within each file (``TIME_ORDER``) for row-group skipping.

    The snapshot folder is derived from the input, so a rerun finds the
    published snapshot and reuses it, and a rerun after a stop midway writes
    a fresh attempt beside the abandoned one; either way the rows are the
    same and none is duplicated. Returns
    table_name, rows_read, rows_written.
    """
    raw = {name: read_table(spark, root, name, strict=True) for name in ALL_TABLES}
    tables = {name: (campaigns.distinct_requests(df) if name in FEEDS else df) for name, df in raw.items()}
    tables = {name: (df.sortWithinPartitions(TIME_ORDER[name]) if name in TIME_ORDER else df) for name, df in tables.items()}
    folder = publish(spark, tables, job_folder(spark, "snapshots", root))
    written = read_tables_at(spark, folder, ALL_TABLES)
    return table_counts(raw, "rows_read").join(table_counts(written, "rows_written"), "table_name")


def prune_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables without orphan rows; table_name, rows_before, rows_after."""
    t = load_tables(spark, root)
    folder = published_path(spark, job_folder(spark, "pruned", root))
    if folder is None:
        folder = new_attempt(job_folder(spark, "pruned", root))
        maintenance.prune_orphans(t, settle_all=settled_all_in(spark, folder))
        commit(spark, folder)
    before = table_counts({n: getattr(t, n) for n in BASE_TABLES}, "rows_before")
    after = table_counts(read_tables_at(spark, folder, BASE_TABLES), "rows_after")
    return before.join(after, "table_name")


def purge_rejected_merchants_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables without rejected merchants and what they owned;
    table_name, rows_before, rows_removed."""
    t = load_tables(spark, root)
    kept = maintenance.purge_merchants(t, maintenance.rejected_merchants(t.merchants))
    folder = publish(spark, kept, job_folder(spark, "purged", root))
    before = table_counts({n: getattr(t, n) for n in BASE_TABLES}, "rows_before")
    after = table_counts(read_tables_at(spark, folder, BASE_TABLES), "rows_after")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def validate_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish valid rows per table and the refused rows with every broken rule."""
    valid, refused = maintenance.validate_records(load_tables(spark, root))
    folder = publish(spark, {**valid, "refused_rows": refused}, job_folder(spark, "validated", root))
    return spark.read.parquet(table_path(folder, "refused_rows"))

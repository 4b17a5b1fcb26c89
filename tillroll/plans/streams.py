"""Stream jobs run over the tables under ``root`` until the files present at
start have been read. Progress and output live under the shared folder, in one
folder per stream and source: a stream started again reads only new files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_dir
from tillroll.sources.snapshot import filesystem, publish
from tillroll.sources.tables import load_tables, table_path
from tillroll.streaming import campaign_tracking, checkout, daily_revenue, published_batches, run_to_end


def stream_dir(spark: SparkSession, stream: str, root: str) -> str:
    """Where ``stream`` over the tables under ``root`` keeps its progress and output."""
    return run_dir(spark, stream, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16])


def stream_source(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """Folder and file pattern to stream ``table`` from: a single Parquet file
    under ``root``, or the part files of a table folder."""
    path = table_path(root, table)
    fs, p = filesystem(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    return root, f"{table}.parquet"


def stream_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per merchant from the invoice stream."""
    work = stream_dir(spark, "stream_daily_revenue", root)
    source, pattern = stream_source(spark, root, "invoices")
    return daily_revenue.run(spark, source, f"{work}/out", f"{work}/checkpoint", pattern=pattern)


def stream_campaign_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    """Invitee click and conversion state from the visit and invoice streams."""
    t = load_tables(spark, root)
    work = stream_dir(spark, "stream_campaign_tracking", root)
    sources = {name: stream_source(spark, root, name) for name in ("promo_visits", "invoices")}
    q = campaign_tracking.start(
        spark, root, t.campaigns, t.campaign_invitees, f"{work}/out", f"{work}/checkpoint", sources=sources
    )
    run_to_end(q)
    state = campaign_tracking.current(spark, f"{work}/out")
    last_batch, _ = published_batches(spark, f"{work}/out")[-1]
    invitees = campaign_tracking.updated_invitees(t.campaign_invitees, state)
    publish(spark, {"campaign_invitees": invitees}, f"{work}/tables/{last_batch}")
    return state


def stream_checkout_job(spark: SparkSession, root: str) -> DataFrame:
    """Checkout requests served as a stream, stock carried between batches."""
    work = stream_dir(spark, "stream_checkout", root)
    source, pattern = stream_source(spark, root, "checkout_requests")
    return checkout.run(spark, source, load_tables(spark, root), f"{work}/state", f"{work}/checkpoint",
                        pattern=pattern)

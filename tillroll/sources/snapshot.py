"""Publishing table snapshots without ever deleting files.

A snapshot folder holds one or more *attempts*: ``attempt-<uuid>/`` folders
with one ``<table>.parquet`` folder per table. An attempt becomes the
snapshot's content when its marker ``_PUBLISHED_attempt-<uuid>`` is created,
which happens only after every table of the attempt is written. Readers
follow the marker (the first in name order, should two attempts both
finish). A job that stops midway leaves an unmarked attempt that is simply
ignored; a rerun writes a fresh attempt, so rows are never duplicated and no
existing file is overwritten or removed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import table_path

MARKER_PREFIX = "_PUBLISHED_"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if it is missing)."""
    if not exists(spark, folder):
        return []
    fs, p = filesystem(spark, folder)
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under ``folder``; nothing exists there yet."""
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def commit(spark: SparkSession, attempt: str) -> None:
    """Publish a fully written attempt by creating its marker beside it."""
    folder, name = attempt.rstrip("/").rsplit("/", 1)
    fs, p = filesystem(spark, f"{folder}/{MARKER_PREFIX}{name}")
    fs.create(p, False).close()


def published_path(spark: SparkSession, folder: str) -> str | None:
    """The published attempt of a snapshot folder, or None if none is published."""
    markers = [n for n in list_names(spark, folder) if n.startswith(MARKER_PREFIX)]
    return f"{folder.rstrip('/')}/{markers[0][len(MARKER_PREFIX):]}" if markers else None


def is_published(spark: SparkSession, folder: str) -> bool:
    return published_path(spark, folder) is not None


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write table ``name`` into a folder that does not hold it yet."""
    df.write.mode("errorifexists").parquet(table_path(folder, name))


def write_tables(tables: dict[str, DataFrame], folder: str, threads: int = 4) -> None:
    """Write independent tables into ``folder`` as concurrent Spark jobs.

    Small tables leave most of the cluster idle when written one after the
    other; submitting them from a few driver threads lets their jobs share it."""
    if len(tables) <= 1 or threads <= 1:
        for name, df in tables.items():
            write_table(df, folder, name)
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(tables))) as pool:
        for f in [pool.submit(write_table, df, folder, name) for name, df in tables.items()]:
            f.result()


def settled_all_in(spark: SparkSession, attempt: str):
    """Like :func:`settled_in`, for a dict of independent tables written together."""

    def settle_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        write_tables(tables, attempt)
        return {name: spark.read.parquet(table_path(attempt, name)) for name in tables}

    return settle_all


def settled_in(spark: SparkSession, attempt: str):
    """A function that writes a table into ``attempt`` and returns it read back,
    so later steps read the written copy instead of recomputing it."""

    def settle(name: str, df: DataFrame) -> DataFrame:
        write_table(df, attempt, name)
        return spark.read.parquet(table_path(attempt, name))

    return settle


def publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> str:
    """Write every table as a new attempt (concurrently) and publish it.

    A folder that is already published is left as it is. Returns the
    published attempt, where the tables are read from."""
    done = published_path(spark, folder)
    if done:
        return done
    attempt = new_attempt(folder)
    write_tables(tables, attempt)
    commit(spark, attempt)
    return published_path(spark, folder)


def overlay(t, delta: dict):
    """Tables after applying checkout-style deltas: new invoices and lines are
    appended; changed product and invitee rows replace the stored ones."""

    def replace_rows(base, changed):
        return base.join(changed.select("id"), "id", "left_anti").unionByName(changed)

    return t.replace(
        invoices=t.invoices.unionByName(delta["new_invoices"]),
        invoice_lines=t.invoice_lines.unionByName(delta["new_lines"]),
        products=replace_rows(t.products, delta["products"]),
        campaign_invitees=replace_rows(t.campaign_invitees, delta["campaign_invitees"]),
    )

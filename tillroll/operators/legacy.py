"""Bringing the rows of an older extract into the current tables under new ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.campaigns import append_with_ids
from tillroll.operators.maintenance import ADDED_COLUMNS
from tillroll.sources.tables import Tables


class Import(NamedTuple):
    """A table with the rows added to it, and for every legacy row its new id or the reason it has none."""

    table: DataFrame
    placed: DataFrame


def import_rows(t: Tables, table: str, old: DataFrame) -> Import:
    """Add the rows of an older version of ``table`` (invoices or campaigns).

    Their ids are taken by other rows, so they get the next free ones in the order of
    their old ids. Rows of unknown merchants, and invoices of unknown stores, are left
    out. Columns that the older version lacks get their defaults.
    """
    current = getattr(t, table)
    merchants = t.merchants.select(F.col("id").alias("user_id"), F.lit(True).alias("known_merchant"))
    judged = old.join(merchants, "user_id", "left")
    reason = F.when(F.col("known_merchant").isNull(), "unknown_merchant")
    if table == "invoices":
        stores = t.stores.select(F.col("id").alias("location_id"), F.lit(True).alias("known_store"))
        judged = judged.join(stores, "location_id", "left")
        reason = reason.when(F.col("location_id").isNotNull() & F.col("known_store").isNull(), "unknown_store")
    judged = judged.withColumn("reason", reason).withColumnRenamed("id", "legacy_id")
    added = append_with_ids(current, judged.where(F.col("reason").isNull()), ["legacy_id"])
    defaults = ADDED_COLUMNS[table]
    upgraded = added.select(
        *(
            (F.col(c) if c in added.columns else F.lit(defaults[c])).cast(current.schema[c].dataType).alias(c)
            for c in current.columns
        )
    )
    ids = added.select("legacy_id", F.col("id").alias("new_id"), "reason").unionByName(
        judged.where(F.col("reason").isNotNull()).select("legacy_id", F.lit(None).cast("long").alias("new_id"), "reason")
    )
    return Import(current.unionByName(upgraded), ids.select(F.lit(table).alias("table_name"), "*"))

"""Jobs for an extract that an older version of the platform wrote.

``legacy_invoices`` and ``legacy_campaigns`` lack the columns added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.legacy import import_rows
from tillroll.operators.maintenance import conform_legacy_extract
from tillroll.plans.jobs import job_folder, publish_once, read_tables_at, table_counts
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.tables import load_tables, table_path

LEGACY = {"invoices": "legacy_invoices", "campaigns": "legacy_campaigns"}


def conform_legacy_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the older extract with all current columns and tables.

    Returns table_name, rows, added_columns and whether the table had to be created."""
    t = load_tables(spark, root)
    extract = {name: getattr(t, LEGACY.get(name, name)) for name in BASE_TABLES}
    tables, report = conform_legacy_extract(spark, extract)
    folder = publish_once(
        spark, job_folder(spark, "conformed", root, [*BASE_TABLES, *LEGACY.values()]), lambda: tables
    )
    added = spark.createDataFrame(report, "table_name string, added_columns array<string>, created boolean")
    return table_counts(read_tables_at(spark, folder, BASE_TABLES), "rows").join(added, "table_name")


def import_legacy_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish invoices and campaigns with the rows of the older extract added.

    Returns table_name, legacy_id and new_id (NULL if not added); the snapshot also
    gives the reason."""

    def build() -> dict[str, DataFrame]:
        t = load_tables(spark, root)
        imports = {name: import_rows(t, name, getattr(t, old)) for name, old in LEGACY.items()}
        placed = imports["invoices"].placed.unionByName(imports["campaigns"].placed)
        return {**{name: done.table for name, done in imports.items()}, "legacy_ids": placed}

    read = ["merchants", "stores", *LEGACY, *LEGACY.values()]
    folder = publish_once(spark, job_folder(spark, "legacy-import", root, read), build)
    return spark.read.parquet(table_path(folder, "legacy_ids")).select("table_name", "legacy_id", "new_id")

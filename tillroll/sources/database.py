"""Moving the base tables between a relational database and Spark over JDBC.

Import reads each table in parallel ranges of its id. Export writes tables
parents before children, each one replacing what the target held (truncate
and insert, never append), so running the export twice leaves the same rows
as running it once. Every partition uses its own connection;
``max_connections`` bounds how many run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import BASE_TABLES, SCHEMAS


def read_tables_from_database(
    spark: SparkSession, url: str, properties: dict[str, str], max_connections: int = 16
) -> dict[str, DataFrame]:
    """Read the ten base tables, each split into ``max_connections`` id ranges.

    The id bounds come from one small aggregate query per table, pushed to the
    database; values are cast to the declared types, so money arrives as
    ``decimal(18,2)`` whatever the source column type."""
    out = {}
    for name in BASE_TABLES:
        bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b", properties=properties).first()
        lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
        df = spark.read.jdbc(
            url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max_connections, properties=properties,
        )
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return out


def export_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    max_connections: int = 16,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Replace the ten base tables in the database at ``url``.

    ``options`` are passed to Spark's JDBC writer (for example
    ``cascadeTruncate`` for targets whose foreign keys block a plain
    truncate). Returns table_name and rows_written, the snapshot's row count.
    """
    counts = []
    for name in BASE_TABLES:
        df = tables[name]
        writer = (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("numPartitions", str(max_connections))
        )
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.jdbc(url, name, properties=properties)
        counts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written")).withColumn("table_name", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "rows_written")

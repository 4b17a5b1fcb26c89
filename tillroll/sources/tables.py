"""Loading the platform's tables from a folder of Parquet files.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of part
files), which is both how extracts arrive and how snapshots are published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import ALL_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_types(found, declared) -> list[str]:
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in got:
            problems.append(f"missing column {name}")
        elif got[name] != dtype:
            problems.append(f"{name}: {got[name].simpleString()} != {dtype.simpleString()}")
    for name in got:
        if name not in want:
            problems.append(f"unexpected column {name}")
    return problems


def check_schema(spark: SparkSession, path: str, name: str, at_once: int = 16) -> None:
    """Raise :class:`SchemaMismatch` if any file of a stored table deviates from its declared schema.

    Merging the files' schemas would hide a column that only some of them lack, so each is
    read by itself, by Spark's tasks, ``at_once`` of them at the same time."""
    declared = SCHEMAS[name]
    files = [unquote(f) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(at_once) as pool:
        schemas = pool.map(lambda file: spark.read.parquet(file).schema, files)
        for file, found in zip(files, schemas, strict=True):
            if problems := _same_types(found, declared):
                raise SchemaMismatch(f"{name}: {file}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table under its declared schema.

    With ``strict`` the schema of every stored file is compared with the declared
    one first and any difference raises :class:`SchemaMismatch` instead of being
    coerced. Otherwise the declared schema is imposed without inference.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark, path, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The platform's tables under one root, read lazily under declared schemas."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.strict)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        merged = {n: self._frames[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, self.root, self.strict, **merged)

    def names(self) -> list[str]:
        return list(ALL_TABLES)


def load_tables(spark: SparkSession, root: str, strict: bool = False) -> Tables:
    """All tables under ``root``; nothing is read until a table is used."""
    return Tables(spark, root, strict)


def frames(spark: SparkSession, frames_by_name: dict[str, DataFrame]) -> Tables:
    """A bundle over DataFrames built in memory, e.g. by a test."""
    return Tables(spark, "", False, **frames_by_name)

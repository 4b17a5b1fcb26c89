"""Row numbers and top-k per group that stay parallel on skewed groups.

A plain ``row_number().over(partitionBy(g))`` sorts every row of a group in a
single task, so one merchant holding a third of the data would hold a third
of the work. :func:`number_rows` instead cuts each group into ordered slices
(``bucket``), counts the slices, turns the counts into running offsets over
the small table of slices, and numbers rows within each slice. The slice
column must be ascending-monotone in the ranking order: a row in an earlier
slice always ranks before a row in a later one.

:func:`top_k` is for small ``k``: Spark plans a partial per-partition group
limit before the shuffle, so each task forwards at most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

ID_SLICE = 1 << 16
_FAR = 1 << 62


def id_slice(c: Column | str, descending: bool = False) -> Column:
    """Slices of 65,536 consecutive ids; NULL ids go last."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.floor(c / F.lit(ID_SLICE)).cast("bigint")
    return F.coalesce(-s if descending else s, F.lit(_FAR))


def hour_slice(c: Column | str, descending: bool = False) -> Column:
    """Hour-long slices of a zone-free timestamp; NULL times go last."""
    c = F.col(c) if isinstance(c, str) else c
    hours = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(c)
    return F.coalesce(-hours if descending else hours, F.lit(_FAR))


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the 1-based row number within ``partition_by`` by ``order_by``.

    ``order_by`` must be a total order inside each group for the result to be
    deterministic.
    """
    parts = list(partition_by)
    b, n, off = "__slice", "__slice_rows", "__slice_offset"
    sliced = df.withColumn(b, bucket)
    counts = sliced.groupBy(*parts, b).agg(F.count(F.lit(1)).alias(n))
    before = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, b, F.coalesce(F.sum(n).over(before), F.lit(0)).alias(off))
    inner = Window.partitionBy(*parts, b).orderBy(*order_by)
    return (
        sliced.join(offsets, on=[*parts, b], how="inner")
        .withColumn(name, F.row_number().over(inner) + F.col(off))
        .drop(b, off)
    )


def number_in_order(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: each row's 1-based number by ``order_by`` over the whole table.

    Rows are dealt out in ranges and written down in order. A row's number is its
    place in its range plus the rows of the ranges before, so the only thing that
    passes through the driver is one row count for each partition.
    """
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the place in it below
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    placed = cut_lineage(ordered.withColumn("__place", place))
    part = F.shiftright("__place", 33)
    before, offsets = 0, []
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((row["part"], before))
        before += row["count"]
    starts = df.sparkSession.createDataFrame(offsets, "__part long, __before long")
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .withColumn(name, F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1)
        .drop("__part", "__place", "__before")
    )


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    name: str = "rank",
) -> DataFrame:
    """Like :func:`number_rows`, as an int: the positions that listings show."""
    return number_rows(df, partition_by, order_by, bucket, name).withColumn(name, F.col(name).cast("int"))


def sums_before(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add, under each name of ``amounts``, the sum of that column over the earlier
    rows of the group, built in slices like :func:`number_rows`."""
    parts, b = list(partition_by), "__slice"
    own = {name: f"__{name}" for name in amounts}
    sliced = df.withColumns({b: bucket, **{own[name]: c for name, c in amounts.items()}})
    slices = sliced.groupBy(*parts, b).agg(*(F.sum(own[name]).alias(name) for name in amounts))
    total = lambda column, window: F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    earlier = Window.partitionBy(*parts).orderBy(b)
    offsets = slices.select(*parts, b, *(total(name, earlier).alias(name) for name in amounts))
    inner = Window.partitionBy(*parts, b).orderBy(*order_by)
    return (
        sliced.join(offsets, [*parts, b])
        .withColumns({name: F.col(name) + total(own[name], inner) for name in amounts})
        .drop(b, *own.values())
    )


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)

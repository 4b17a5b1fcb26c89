"""Stock allocation: which carts the stock can serve, in arrival order.

A cart is accepted when, for every product, its demand (its lines for that
product summed) fits the stock left by earlier accepted carts; a refused cart
takes nothing. With stock 5 and carts of 3, 4 and 2 the verdicts are accept,
refuse, accept, so this is not a running sum.

The order matters only where stock is short. A product whose total demand fits
its stock can never refuse a cart, so carts without a short product are accepted
straight away. The others are decided in parallel rounds. Each round takes, for
every line, two sums over the earlier carts for its product: what accepted carts
took, and what undecided carts might still take. A cart is accepted when its
demand fits even if all undecided carts before it are served, and refused when it
does not fit even if none of them is. The first undecided cart always meets one of
the two, so every round decides some; a few rounds usually decide all.

The sums are built in slices of the arrival order, so a product that is in most
carts is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import hour_slice, id_slice, sums_before
from tillroll.session import cut_lineage


def _judge(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One round: the lines of undecided carts with ``accepted`` set where it can be told.

    ``lines`` also holds the carts that the round before accepted; what they
    took is subtracted from ``room``, the stock left for a line."""
    first = keys[0]
    undecided = F.col("accepted").isNull()
    summed = sums_before(
        lines,
        ["product_id"],
        [F.col(k).asc_nulls_last() for k in keys],
        hour_slice(first) if first == "ts" else id_slice(first),
        {
            "taken": F.when(undecided, 0).otherwise(F.col("quantity")),
            "ahead": F.when(undecided, F.col("quantity")).otherwise(0),
        },
    )
    cart = Window.partitionBy("request_id")
    room = F.col("room")
    # A line without a quantity cannot be served from short stock.
    fits = F.min(F.coalesce(F.col("ahead") + F.col("quantity") <= room, F.lit(False))).over(cart)
    never_fits = F.max(F.coalesce(F.col("quantity") > room, F.lit(True))).over(cart)
    return (
        summed.where(undecided)
        .withColumn("room", room - F.col("taken"))
        .withColumn("accepted", F.when(fits, True).when(never_fits, False))
        .select(*lines.columns)
    )


def _contended_verdicts(lines: DataFrame, keys: list[str]) -> DataFrame:
    """(request_id, accepted) for the carts of ``lines``, which compete for short products."""
    decided = []
    while True:
        lines = cut_lineage(_judge(lines, keys))
        decided.append(lines.where("accepted is not null").select("request_id", "accepted").distinct())
        if lines.where("accepted is null").isEmpty():
            return reduce(DataFrame.unionByName, decided)
        lines = lines.where("accepted is null or accepted")


def allocate(
    demand: DataFrame, stock: DataFrame, order: Sequence[str] = ("ts", "request_id")
) -> tuple[DataFrame, DataFrame]:
    """Accept or refuse carts in ``order`` against the stock.

    ``demand``: one row per cart line, with request_id, the ``order``
    columns, product_id and quantity. ``stock``: product_id and stock (NULL
    reads as 0). Returns (request_id, accepted) for every cart and
    (product_id, stock_before, taken, stock_after) for every stocked product.
    """
    keys = list(dict.fromkeys([*order, "request_id"]))
    per_product = cut_lineage(
        demand.groupBy(*keys, "product_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    start = stock.select("product_id", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"))
    totals = per_product.groupBy("product_id").agg(F.sum("quantity").alias("total"))
    short = (
        totals.join(start, "product_id", "left")
        .withColumn("room", F.coalesce("stock", F.lit(0)))
        .where("total > room")
        .select("product_id", "room")
    )
    contended = cut_lineage(
        per_product.join(short, "product_id").withColumn("accepted", F.lit(None).cast("boolean"))
    )
    free = (
        per_product.select("request_id")
        .distinct()
        .join(contended, "request_id", "left_anti")
        .withColumn("accepted", F.lit(True))
    )
    verdicts = cut_lineage(free.unionByName(_contended_verdicts(contended, keys)))
    taken = (
        per_product.join(verdicts.where("accepted"), "request_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("taken"))
    )
    left = start.join(taken, "product_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    remaining = left.select(
        "product_id",
        F.col("stock").alias("stock_before"),
        "taken",
        (F.col("stock") - F.col("taken")).alias("stock_after"),
    )
    return verdicts, remaining

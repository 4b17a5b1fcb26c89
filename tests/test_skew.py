"""Slice-wise ranking spreads one huge group over many tasks and still gives
the same positions as a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import hour_slice, rank_within


def test_hot_group_is_spread_and_ranks_match(spark):
    n = 200_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, (F.col("id") % 7) + 2).otherwise(F.lit(1)).alias("user_id"),
        F.col("id"),
        (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id") % 2000)).alias("ts"),
    )
    order = [F.col("ts").desc_nulls_last(), F.col("id")]
    ranked = rank_within(rows, ["user_id"], order, hour_slice("ts", descending=True))
    with_task = ranked.withColumn("task", F.spark_partition_id())
    hot = with_task.filter(F.col("user_id") == 1).groupBy("task").count().collect()
    hot_rows = sum(r["count"] for r in hot)
    assert hot_rows == n - n // 10
    assert len(hot) >= 4
    assert max(r["count"] for r in hot) < 0.6 * hot_rows
    plain = rows.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("int"))
    assert ranked.select("id", "rank").exceptAll(plain.select("id", "rank")).count() == 0

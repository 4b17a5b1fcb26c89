"""Keep long texts out of an exchange when their documents don't take part in it.

Joining texts with a table of ids sends every text to another machine, those that find
no partner too. A bitmap of the ids' hashes tells most of these apart beforehand. It
has at most ``BITS`` bits whatever the number of ids, so it can be sent to every task;
with very many ids it only lets more texts through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB, in rows of 4 KB.
BITS = 1 << 27


def _number(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(BITS))


def mark_listed(rows: DataFrame, doc_id: Column, ids: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: false where ``ids`` (doc_id) surely lacks the row's id.

    ``ids`` is worked out for this alone, so it should be written down already.
    """
    numbers = ids.select(_number(F.col("doc_id")).alias("n"))
    bitmap = numbers.groupBy(F.bitmap_bucket_number("n").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("__bits")
    )
    number = _number(doc_id)
    bit = F.bitmap_bit_position(number)
    byte = F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    listed = F.floor(value / F.pow(F.lit(2), bit % 8)) % 2 == 1
    joined = rows.withColumn("__bucket", F.bitmap_bucket_number(number)).join(F.broadcast(bitmap), "__bucket", "left")
    return joined.withColumn("listed", F.coalesce(listed, F.lit(False))).drop("__bucket", "__bits")

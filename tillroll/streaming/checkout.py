"""Checkout served continuously: each micro-batch of requests is judged and
booked against the stock left by earlier batches.

Stock goes to requests in arrival order: file by file as they came, and ascending
request_id within a file. So it makes no difference how Spark groups files into
micro-batches, and a late request is served with the stock left when it arrives.
Of a request delivered more than once the earliest copy counts; copies of requests
in earlier batches are found in the published verdicts, of which Spark only reads
the parts that hold ids like those of the batch.

Every micro-batch publishes one folder ``batch_id=N`` with its verdicts and its
deltas (new invoices and lines, changed stock and invitee rows, refused requests)
plus the id counters the next batch continues from; a batch whose folder is already
published is skipped, so a replay after a restart changes nothing, and a batch that
never committed is written afresh as a new attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ranking import number_in_order
from tillroll.operators.checkout import book_checkout, judge_checkout
from tillroll.session import cut_lineage
from tillroll.sources.snapshot import commit, new_attempt, published_path, settled_all_in, settled_in
from tillroll.sources.tables import Tables, table_path
from tillroll.streaming import published_batches, read_stream, run_to_end

#: Checkout orders a batch by request_id, which stands for the place in the batch here.
ARRIVAL = ("request_id",)
#: When and as which file a request arrived.
FILE = "__file"
#: Tables whose changed rows later batches build on.
CARRIED = ("products", "campaign_invitees")
#: Every so many batches, one also writes all rows changed so far, so that the
#: next batches need not read the changes of every batch since the start.
COMPACT_EVERY = 20


def _changed(spark: SparkSession, batches: list[tuple[int, str]], table: str, current: str | None = None) -> DataFrame:
    """The newest version of every row of ``table`` that ``batches`` changed, and
    the batch being written to the folder ``current``."""
    full = max((i for i, (batch, _) in enumerate(batches) if _is_compacted(batch)), default=None)
    paths = [table_path(path, table) for _, path in batches[0 if full is None else full + 1 :]]
    if full is not None:
        paths.append(table_path(batches[full][1], f"{table}_state"))
    if current is not None:
        paths.append(table_path(current, table))
    rows = spark.read.parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1).cast("long")
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), batch).alias("row"))
    return latest.select("row.*")


def _is_compacted(batch_id: int) -> bool:
    return batch_id % COMPACT_EVERY == COMPACT_EVERY - 1


def state_before(spark: SparkSession, base: Tables, state: str, batch_id: int) -> tuple[Tables, tuple[int, int] | None]:
    """Stock and invitees as left by every published batch below ``batch_id``,
    and the id counters to continue from."""
    done = [(b, path) for b, path in published_batches(spark, state) if b < batch_id]
    if not done:
        return base, None
    changed = {name: _changed(spark, done, name) for name in CARRIED}
    counters = spark.read.parquet(table_path(done[-1][1], "counters")).first()
    tables = base.replace(
        **{
            name: getattr(base, name).join(rows.select("id"), "id", "left_anti").unionByName(rows)
            for name, rows in changed.items()
        }
    )
    return tables, (counters["last_invoice_id"], counters["last_line_id"])


def new_requests(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """The batch's requests that no earlier batch held, each once, with their ``place`` in arrival order."""
    copies = batch.groupBy("request_id").agg(F.min_by(F.struct(*batch.columns), FILE).alias("row"))
    requests = cut_lineage(copies.select("row.*"))
    lowest, highest = requests.agg(F.min("request_id"), F.max("request_id")).first()
    done = [table_path(path, "verdicts") for b, path in published_batches(spark, state) if b < batch_id]
    if done and lowest is not None:
        seen = spark.read.parquet(*done).where(F.col("request_id").between(lowest, highest))
        requests = requests.join(seen, "request_id", "left_anti")
    return number_in_order(requests, [F.col(FILE), F.col("request_id")], "place").drop(FILE)


def batch_handler(base: Tables, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{state}/batch_id={batch_id}"
        if published_path(spark, folder):
            return
        tables, counters = state_before(spark, base, state, batch_id)
        if counters is None:
            counters = (base.invoices.agg(F.max("id")).first()[0] or 0, base.invoice_lines.agg(F.max("id")).first()[0] or 0)
        requests = new_requests(spark, batch, state, batch_id)
        ids = requests.select("place", F.col("request_id").alias("__id"))

        def with_ids(rows: DataFrame) -> DataFrame:
            named = rows.join(ids, rows["request_id"] == ids["place"])
            return named.withColumn("request_id", F.col("__id")).select(rows.columns)

        by_place = requests.withColumn("request_id", F.col("place")).drop("place")
        judged, lines, remaining = judge_checkout(tables, ARRIVAL, by_place)
        booked = book_checkout(tables, judged, lines, remaining, ARRIVAL, first_ids=counters)
        booked["refused"] = with_ids(booked["refused"])
        attempt = new_attempt(folder)
        settle = settled_in(spark, attempt)
        verdicts = with_ids(judged.select("request_id", "channel", "verdict", "amount"))
        settle("verdicts", verdicts.sortWithinPartitions("request_id"))
        written = settled_all_in(spark, attempt)(booked)
        if _is_compacted(batch_id):
            done = [(b, path) for b, path in published_batches(spark, state) if b < batch_id]
            for name in CARRIED:
                settle(f"{name}_state", _changed(spark, done, name, attempt))
        last = written["new_invoices"].agg(F.max("id")).first()[0]
        last_line = written["new_lines"].agg(F.max("id")).first()[0]
        settle("counters", spark.createDataFrame(
            [(last or counters[0], last_line or counters[1])], "last_invoice_id long, last_line_id long"
        ))
        commit(spark, attempt)

    return handle


def start(spark: SparkSession, source: str, base: Tables, state: str, checkpoint: str,
          pattern: str | None = None, files_per_batch: int | None = None):
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(FILE)
    stream = read_stream(spark, source, "checkout_requests", pattern, files_per_batch).select("*", arrived)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_handler(base, state))
        .trigger(availableNow=True)
        .start()
    )


def verdicts(spark: SparkSession, state: str) -> DataFrame:
    """Every request's verdict and amount across the published batches."""
    folders = [path for _, path in published_batches(spark, state)]
    return spark.read.parquet(*[table_path(f, "verdicts") for f in folders]).select("request_id", "verdict", "amount")


def run(spark: SparkSession, source: str, base: Tables, state: str, checkpoint: str,
        pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    run_to_end(start(spark, source, base, state, checkpoint, pattern, files_per_batch))
    return verdicts(spark, state)

"""Where jobs keep checkpoints and the folders they publish.

Jobs that write (snapshots, stream checkpoints, cut lineage) use the shared
folder named by the session's ``spark.checkpoint.dir``. On a cluster that
folder must be set and reachable from every executor. Only in local mode, when
nothing is configured, a fresh folder is created and registered on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and job outputs."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared folder.

    A caller that wants reruns to land in the same place passes a stable
    ``run_id``; otherwise every call gets a new folder.
    """
    return f"{shared_dir(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder, in at most ``parts`` files, and drop its lineage."""
    shared_dir(df.sparkSession)
    return (df.coalesce(parts) if parts else df).checkpoint(eager=True)


def parts_for(docs: DataFrame, part_bytes: int = 8 << 20) -> int:
    """How many partitions are worth having for what is made from the texts of ``docs``.

    One for every ``part_bytes`` of text, and one for every core at least. A session set up
    for large tables would otherwise write hundreds of tiny files for a small one, and
    on local disks Spark starts a process or two for each file it writes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // part_bytes))


def worked_out(ids: DataFrame, few: int = 1_000_000) -> DataFrame:
    """``ids``, worked out once. Where they are few, joins send them to every executor,
    so that a large table which they are looked up in is not shuffled."""
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= few else ids


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` of tables.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a
    task's share fits executor memory and spills rarely; adaptive execution
    then merges small shuffle partitions, splits skewed join partitions
    (a merchant or product holding a large share of the rows) and turns
    joins with a measured small side into broadcasts. Apply the result when
    building the session, e.g. ``builder.config(map=scale_settings(n))``.
    """
    # Reports shuffle partial aggregates, far less than they read: plan for a
    # quarter of the input, and cap the count to keep shuffle metadata small.
    shuffle_partitions = min(65536, max(200, -(-input_bytes // (4 * partition_bytes))))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_partitions),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }

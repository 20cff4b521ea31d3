"""Exactly-once micro-batch output as a log of batch partitions.

A ``foreachBatch`` sink writes each micro-batch to ``<path>/batch_id=<n>`` with
``overwrite``.  Structured Streaming replays a failed batch with the same id
and the same rows (its offsets are logged in the checkpoint first), so a retry
replaces the partial attempt instead of adding to it: every input row lands
exactly once.  Readers see only committed files (Spark skips ``_temporary``).

Rewriting a whole table per micro-batch would cost the table size each time;
the log costs the batch size, and readers fold it (latest version per key, or
sums of deltas) with one aggregate.  ``compact`` folds the committed batches
into a snapshot ``<path>_snapshots/upto=<last batch id>``; readers then fold
the newest complete snapshot plus the batches after it, so the read cost stays
bounded however many batches have run.  Folds are associative (latest per key,
maximum, sum), so folding a snapshot again gives the same answer.  Compact
while the stream is stopped, or between ``availableNow`` runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch as partition ``batch_id`` of the log, replacing a retry."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed batches of a log, with their ``batch_id``."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    return spark.read.schema(full).parquet(path)


def latest_per_key(log: DataFrame, keys, keep_batch: bool = False) -> DataFrame:
    """The row of the greatest ``batch_id`` for each key (partial aggregate, no window)."""
    payload = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct("batch_id", *payload)).alias("__v")
    kept = ["batch_id"] if keep_batch else []
    return log.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"__v.{c}").alias(c) for c in payload + kept]
    )


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest complete snapshot of the log, if any.

    A snapshot counts only once its job committed (Spark's ``_SUCCESS`` mark).
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshot_root(path))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            upto = int(name.split("=", 1)[1])
            best = upto if best is None else max(best, upto)
    return best


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Log rows still needed: the newest complete snapshot plus later batches."""
    log = read_log(spark, path, schema)
    upto = newest_snapshot(spark, path)
    if upto is None:
        return log
    snap = spark.read.schema(log.schema).parquet(f"{_snapshot_root(path)}/upto={upto}")
    return snap.unionByName(log.where(F.col("batch_id") > upto))


def compact(spark: SparkSession, path: str, schema: StructType, fold) -> int | None:
    """Fold every committed batch into a snapshot; returns the batch id it covers.

    ``fold`` maps log-shaped rows (with ``batch_id``) to log-shaped rows, e.g.
    the latest row per key.  The snapshot is a new folder; earlier snapshots
    and batches stay readable until a reader moves to the new one.
    """
    current = read_current(spark, path, schema)
    upto = current.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    folded = fold(current).withColumn("batch_id", F.lit(upto).cast("long"))
    folded.write.mode("overwrite").parquet(f"{_snapshot_root(path)}/upto={upto}")
    return upto

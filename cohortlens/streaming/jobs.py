"""Incremental jobs on Structured Streaming.

* ``career_rates_stream``: career rates kept current as batting files arrive.
  Per-player sums live in the streaming state store (checkpointed), so a
  restart resumes from the last committed batch and counts each row once.
* ``batting_upsert_stream``: a later release of batting rows applied as they
  arrive; the state keeps each key's latest version, late or redelivered rows
  change nothing, and the current table is base rows merged with the latest
  versions.
* ``route_lines_stream``: text lines routed into batting, appearance and
  quarantine tables as files arrive, with per-file counts.

Every job runs with ``availableNow`` by default (process what has arrived,
then stop) and can run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions import rates
from cohortlens.operators import career, cleaning, lines
from cohortlens.sources.tables import BATTING, BATTING_UPDATES, RAW_LINES, ddl
from cohortlens.streaming import delta_log

CAREER_SCHEMA = "player_id string, num_m bigint, den bigint, total_ab bigint, last_year int"
KEY = list(cleaning.KEY)
# Logged key versions: the key, then loaded_at and change, then the other batting columns.
_VERSIONS_DDL = (
    ", ".join(f"{c} {t}" for c, t in BATTING if c in KEY)
    + ", loaded_at timestamp, change string, "
    + ", ".join(f"{c} {t}" for c, t in BATTING if c not in KEY)
)
_COUNTS_DDL = "file_name string, batting bigint, appearances bigint, rejected bigint"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    t = trigger or {"availableNow": True}
    return writer.trigger(**t).start()


def career_rates_stream(
    spark: SparkSession,
    source_dir: str,
    weights: DataFrame,
    out_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream of career sums from batting files in ``source_dir``.

    ``out_dir`` holds ``checkpoint/`` and the delta log ``sums/`` of players
    whose sums changed in each batch; :func:`current_career_rates` reads it.
    """
    stream = (
        spark.readStream.schema(ddl(BATTING))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    sums = career.career_sums(career.weighted_rows(stream, weights))

    def sink(batch: DataFrame, batch_id: int) -> None:
        delta_log.write_batch(batch, f"{out_dir}/sums", batch_id)

    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(sink)
    )
    return _start(writer, trigger)


def current_career_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """``player_id, woba, total_ab, last_year`` from the latest sums of each player."""
    from pyspark.sql.types import _parse_datatype_string

    log = delta_log.read_current(spark, f"{out_dir}/sums", _parse_datatype_string(CAREER_SCHEMA))
    latest = delta_log.latest_per_key(log, ["player_id"])
    return latest.select(
        "player_id",
        rates.rate_from_milli(F.col("num_m"), F.col("den")).alias("woba"),
        F.col("total_ab").cast("bigint").alias("total_ab"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def batting_upsert_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start applying update rows from ``source_dir``; keeps each key's latest version.

    The state holds, per key, the version with the greatest ``loaded_at``
    (ties broken by the row itself, deterministically).  Keys touched by a
    batch are logged with their current version under ``versions/``.
    """
    stream = (
        spark.readStream.schema(ddl(BATTING_UPDATES))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    current = cleaning.current_updates(stream, [c for c, _ in BATTING])

    def sink(batch: DataFrame, batch_id: int) -> None:
        delta_log.write_batch(batch, f"{out_dir}/versions", batch_id)

    writer = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(sink)
    )
    return _start(writer, trigger)


def _applied_versions(log: DataFrame) -> DataFrame:
    """Each key's version in force: the greatest ``loaded_at``, and of equal ones the first applied."""
    keys = list(cleaning.KEY)
    rest = [c for c in log.columns if c not in (*keys, "loaded_at", "batch_id")]
    version = F.max(F.struct("loaded_at", (-F.col("batch_id")).alias("earlier"), *rest)).alias("v")
    return log.groupBy(*keys).agg(version).select(*keys, *[F.col(f"v.{c}").alias(c) for c in ("loaded_at", *rest)])


def current_batting(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """The batting table now: ``base`` with every key's latest logged version applied.

    A row that arrives in a later batch with an equal ``loaded_at`` changes nothing.
    """
    from pyspark.sql.types import StructType

    cols = [c for c, _ in BATTING]
    schema = StructType.fromDDL(_VERSIONS_DDL)
    log = delta_log.read_current(spark, f"{out_dir}/versions", schema)
    return cleaning.merge_updates(base.select(*cols), _applied_versions(log))


def route_lines_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start routing text lines from ``source_dir`` into three tables and per-file counts.

    Each batch is classified once (cached for its four writes) and written to
    ``batting/``, ``appearances/``, ``quarantine/`` and ``counts/`` as the
    batch's partition, so a replayed batch replaces its own output.
    """
    stream = (
        spark.readStream.schema(ddl(RAW_LINES))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = lines.classify(batch).persist()
        try:
            delta_log.write_batch(lines.batting_records(classified), f"{out_dir}/batting", batch_id)
            delta_log.write_batch(lines.appearance_records(classified), f"{out_dir}/appearances", batch_id)
            delta_log.write_batch(lines.rejects(classified), f"{out_dir}/quarantine", batch_id)
            delta_log.write_batch(lines.per_file_counts(classified), f"{out_dir}/counts", batch_id)
        finally:
            classified.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(sink)
    return _start(writer, trigger)


def routed_file_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_name, batting, appearances, rejected`` summed over all batches."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(_COUNTS_DDL)
    log = delta_log.read_current(spark, f"{out_dir}/counts", schema)
    return log.groupBy("file_name").agg(
        F.sum("batting").alias("batting"),
        F.sum("appearances").alias("appearances"),
        F.sum("rejected").alias("rejected"),
    )


def compact_outputs(spark: SparkSession, out_dir: str, kind: str) -> int | None:
    """Fold the output log of a stopped stream (``kind``: 'career', 'upsert' or
    'routing') into a snapshot; returns the last batch id it covers."""
    from pyspark.sql.types import StructType, _parse_datatype_string

    if kind == "career":
        schema = _parse_datatype_string(CAREER_SCHEMA)
        return delta_log.compact(
            spark, f"{out_dir}/sums", schema, lambda rows: delta_log.latest_per_key(rows, ["player_id"], keep_batch=True)
        )
    if kind == "upsert":
        schema = StructType.fromDDL(_VERSIONS_DDL)
        return delta_log.compact(
            spark, f"{out_dir}/versions", schema,
            lambda rows: _applied_versions(rows).select(*schema.names).withColumn("batch_id", F.lit(0).cast("long")),
        )
    if kind == "routing":
        schema = StructType.fromDDL(_COUNTS_DDL)
        return delta_log.compact(
            spark, f"{out_dir}/counts", schema,
            lambda rows: rows.groupBy("file_name").agg(
                *[F.sum(c).alias(c) for c in ("batting", "appearances", "rejected")]
            ).withColumn("batch_id", F.lit(0).cast("long")),
        )
    raise ValueError(f"unknown stream output kind: {kind}")

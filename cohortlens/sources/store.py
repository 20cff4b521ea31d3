"""Where jobs keep stored tables, and which version of them is current.

Stored results live under the cluster's shared checkpoint folder (the session
setting ``spark.checkpoint.dir``), or under a folder the caller passes.  Every run
writes a new version in a folder of its own.  It becomes the current version by one
small record that is written after everything else.  So a rerun replaces what readers
find, a run that stops midway changes nothing for them, and earlier versions stay
readable.  Nothing is deleted: ``versions`` lists what is no longer current.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version bigint, name string, folder string, committed_at timestamp"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir`` of the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor "
            "can reach, or pass an output folder explicitly"
        )
    return d.rstrip("/") + "/cohortlens"


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for tables that one run of ``job`` shares between its steps."""
    return f"{storage_root(spark)}/{job}/{uuid4().hex}"


def stored_at(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where the versions of what ``job`` stores lie: ``output_dir``, or a folder of its own."""
    return output_dir.rstrip("/") if output_dir else f"{storage_root(spark)}/{job}"


@contextmanager
def new_version(spark: SparkSession, job: str, output_dir: str | None = None, name: str | None = None) -> Iterator[str]:
    """A new folder for the next version of what ``job`` stores.

    The version is current from the end of the block on.  If the block fails, the
    version before stays current.
    """
    base = stored_at(spark, job, output_dir)
    folder = new_folder(base)
    yield folder
    commit(spark, base, folder, name)


def new_folder(base: str) -> str:
    """A folder in ``base`` for a version that ``commit`` makes current later."""
    return f"{base}/{uuid4().hex}"


def commit(spark: SparkSession, base: str, folder: str, name: str | None = None) -> None:
    """Make the complete version in ``folder`` the current one of ``base``."""
    last = _committed(spark, base).agg(F.max("version")).first()[0] or 0
    record = spark.range(0, 1, 1, 1).select(
        F.lit(last + 1).cast("bigint").alias("version"), F.lit(name).cast("string").alias("name"),
        F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at"),
    )
    record.write.parquet(f"{base}/versions/run={uuid4().hex}")


def _committed(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(base.rstrip("/") + "/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSIONS)


def versions(spark: SparkSession, base: str) -> list:
    """Complete versions stored in ``base``, oldest first, as rows (version, name, folder, committed_at).

    The last one is current; there is one row for each run.  Folders in ``base`` that are not
    listed belong to runs that stopped or are still writing.
    """
    # Runs that end at the same moment get the same number; the order is the same for all readers.
    return _committed(spark, base).select("version", "name", "folder", "committed_at").orderBy("version", "committed_at", "folder").collect()


def current(spark: SparkSession, base: str) -> str | None:
    """Folder of the current version in ``base``; None before the first."""
    stored = versions(spark, base)
    return stored[-1].folder if stored else None


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` at ``path``, which must hold no table yet, and read it back.

    The returned DataFrame reads the stored copy, so later steps start from the
    written table instead of recomputing the lineage.
    """
    df.write.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def shared(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once for a plan that reads it from several branches.

    Branches that prune columns differently do not share exchanges, so an
    aggregate they all start from would be computed once per branch.  Storing
    it as Parquet at ``path`` computes it once, cuts the lineage so a lost executor does not replay the
    scans behind it, and keeps column pruning for the readers.
    """
    return materialize(df, path)


def materialize_all(pairs) -> list[DataFrame]:
    """Store several independent DataFrames at once.

    Each write is its own Spark job; submitting them from separate threads
    lets the scheduler run them side by side instead of one after another.
    Returns the stored copies in the order given.
    """
    pairs = list(pairs)
    with ThreadPoolExecutor(max_workers=max(1, len(pairs))) as pool:
        futures = [pool.submit(materialize, df, path) for df, path in pairs]
        return [f.result() for f in futures]

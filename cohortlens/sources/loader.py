"""Bulk loading CSV files into a stored all-string collection.

Each load carries a ``load_id`` and writes the partition ``load_id=<id>`` of
the collection with dynamic partition overwrite.  Files appear only when the
load's job commits, so a load stopped midway leaves nothing of itself, and
rerunning the same load rewrites its own partition: each input line is stored
exactly once.  A new load id appends every row again (a deliberate reload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.files import read_csv_strings


def bulk_load(spark: SparkSession, csv_path: str, collection: str, load_id: str) -> None:
    """Append the rows of the headed CSV files at ``csv_path`` as strings ('' for empty)."""
    rows = read_csv_strings(spark, csv_path).withColumn("load_id", F.lit(load_id))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(collection)
    )


def read_collection(spark: SparkSession, collection: str, columns) -> DataFrame:
    """Every stored row of the collection (all loads), columns as strings."""
    schema = ", ".join(f"`{c}` string" for c in columns) + ", load_id string"
    return spark.read.schema(schema).parquet(collection).select(*columns)

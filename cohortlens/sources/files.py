"""File scans and sinks: headed CSV, text lines, JSON documents.

Readers bind columns by header name, never by position.  Sinks write to a new
folder and fail if it holds output already, so no earlier result is ever lost;
the new files appear only when the job commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.tables import typed

# RFC 4180 quoting: a quote inside a quoted field is doubled.  Spaces belong to the value.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _reader(spark: SparkSession, multiline: bool):
    # Quoted fields may hold line breaks only when ``multiline`` is set; such
    # files are read whole by one task each, so it is off by default.
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed CSV with column types inferred from the data (one extra pass)."""
    return _reader(spark, multiline).option("inferSchema", "true").csv(path)


def read_csv_strings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed CSV with every value a string and empty fields as ``''``, never NULL."""
    df = _reader(spark, multiline).option("inferSchema", "false").csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_csv_typed(
    spark: SparkSession,
    path: str,
    columns,
    source_names: dict[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Headed CSV bound by header name and cast to ``columns`` (canonical name, type).

    ``source_names`` maps canonical names to header names where they differ.
    Values are read as strings first, then cast by name, so any column order
    binds the same way.  Empty fields are NULL.  A value that is not of its
    column's type fails the read with an error that names both.
    """
    raw = _reader(spark, multiline).option("inferSchema", "false").csv(path)
    names = source_names or {}
    renamed = raw.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c, _ in columns])
    return renamed.select(*[(F.col(c) if t == "string" else _strict(c, t)).alias(c) for c, t in columns])


def _strict(name: str, type_: str):
    value = F.col(name)
    error = F.raise_error(F.concat(F.lit(f"{name} is not of type {type_}: "), value)).cast(type_)
    return F.coalesce(value.try_cast(type_), F.when(value.isNotNull(), error))


def write_csv(df: DataFrame, path: str, file_rows: int = 0) -> None:
    """Headed CSV files, NULL as an empty field; each has at most ``file_rows`` rows, if given."""
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def write_single_csv(df: DataFrame, path: str, order=None) -> None:
    """One headed CSV file under ``path``, rows in ``order``.

    A single file is written by one task, so the rows are moved to one
    partition and sorted there (spilling if needed); a global ``orderBy``
    would add a sampling job for range bounds and then be coalesced anyway.
    """
    out = df.repartition(1)
    if order is not None:
        out = out.sortWithinPartitions(*order)
    out.write.options(**CSV_OPTIONS).csv(path)


FILE_ROWS = 1_000_000
EMPTY = "\uffff"


def write_sorted_csv(df: DataFrame, path: str, order, file_rows: int = FILE_ROWS) -> None:
    """Headed CSV files that form one table sorted by ``order`` when read by ascending name.

    Ranges of ``order`` are sorted side by side, so no task handles the whole table; give
    enough columns to tell the rows of a frequent key apart.  A file has at most
    ``file_rows`` rows.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def read_sorted_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Rows of ``write_sorted_csv`` with ``row_no``, counted from 1 through all files by ascending name.

    Values may hold line breaks, so each file is read by one task.
    """
    # NULL is an empty field and empty text is "", which the reader tells apart only by a mark of its own.
    rows = _reader(spark, True).option("emptyValue", EMPTY).schema(", ".join(f"`{c}` {t}" for c, t in columns)).csv(path)
    texts = {c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c, t in columns if t == "string"}
    rows = rows.withColumns(texts).select("*", F.col("_metadata.file_name").alias("__file"), F.monotonically_increasing_id().alias("__at"))
    # One row for each file.
    sizes = rows.groupBy("__file").agg(F.count("*").alias("__rows"))
    before = F.coalesce(F.sum("__rows").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("__file", before.alias("__before"))
    place = F.row_number().over(Window.partitionBy("__file").orderBy("__at"))
    numbered = rows.withColumn("__place", place).join(F.broadcast(starts), "__file")
    return numbered.select((F.col("__before") + F.col("__place")).cast("bigint").alias("row_no"), *[c for c, _ in columns])


def read_report_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a written report back with its fixed schema."""
    return typed(
        _reader(spark, False).schema(", ".join(f"`{c}` {t}" for c, t in columns)).csv(path),
        columns,
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Text files, one ``line`` per row, no header."""
    lines.select("line").write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_documents(
    spark: SparkSession, path: str, columns, source_names: dict[str, str] | None = None
) -> DataFrame:
    """JSON-lines documents read with a fixed schema (no inference pass).

    Fields missing from a document read NULL.  ``source_names`` maps canonical
    names to document field names.
    """
    names = source_names or {}
    schema = ", ".join(f"`{names.get(c, c)}` {t}" for c, t in columns)
    docs = spark.read.schema(schema).json(path)
    return docs.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c, _ in columns])


def write_documents(df: DataFrame, path: str) -> None:
    """JSON lines, NULL fields omitted."""
    df.write.json(path)

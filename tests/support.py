"""Helpers shared by the tests: sample folders, a DuckDB over a sample, and
an order-free comparable form of result rows."""

import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("batting", "appearances", "halloffame", "woba_weights", "raw_lines", "batting_docs",
          "appearance_docs", "batting_updates")


def data(name: str) -> str:
    """Folder of one sample (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        # The folder with repeated keys and NULLs sits beside the samples.
        path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), name)
    return path


def duck_for(sample: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data(sample)}/{t}.parquet'")
    return con


def norm(v):
    """Comparable form of a result value (structs and maps by field name)."""
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)

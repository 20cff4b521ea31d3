"""Reference SQL kept beside the jobs, as an independent statement of what
several of them compute.  It is written for an embedded SQL engine over the
same tables (registered as views under their names) and is used in tests to
check the Spark plans value for value.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _prelude(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """SQL text of ``sql/<name>.sql`` with shared preludes filled in.

    A placeholder ``{x}`` stands for the common table expressions of
    ``sql/_x.sql``, or for the whole query of ``sql/x.sql``.
    """
    return with_preludes((SQL_DIR / f"{name}.sql").read_text())


def with_preludes(text: str) -> str:
    """Fill every ``{x}`` placeholder of ``text`` with ``sql/_x.sql`` or ``sql/x.sql``."""
    for part in SQL_DIR.glob("*.sql"):
        mark = "{" + part.stem.removeprefix("_") + "}"
        if mark in text:
            text = text.replace(mark, with_preludes(_prelude(part.stem)))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))

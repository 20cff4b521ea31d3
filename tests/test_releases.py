"""Published releases: sorted files and the report after each delivery."""

import os
import random
import shutil

from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from cohortlens.plans import releases, report
from cohortlens.sources import files, keyed_table, store
from cohortlens.sources.tables import BATTING, read_table
from support import data, rows_of


def test_sorted_files_form_one_table(spark, tmp_path):
    d, base = data("odd"), str(tmp_path)
    got = releases.sorted_batting_release(spark, d, base, file_rows=500).orderBy("row_no").collect()
    merged = cleaning.merge_updates(read_table(spark, d, "batting"), read_table(spark, d, "batting_updates"))

    def place(row):
        return [(v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in (row[c] for c in releases.RELEASE_ORDER)]

    expected = sorted(merged.collect(), key=place)
    assert [tuple(r) for r in got] == [(k, *r) for k, r in enumerate(expected, 1)]
    folder = store.current(spark, base) + "/batting"
    names = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))
    assert len(names) > len(expected) // 500
    lines = []
    for n in names:
        text = open(os.path.join(folder, n)).read().splitlines()
        assert text[0] == ",".join(c for c, _ in BATTING)
        lines += text[1:]
    assert [x.split(",")[0] for x in lines] == [r.player_id for r in expected]


def test_any_text_survives_sorted_files(spark, tmp_path):
    texts = [None, "", " a ", 'say "so"', "a,b", "two\nlines", "cr\r\nlf", "\r", "back\\slash", '\\"', "é", '"', "x"]
    rows = [(t, k) for k, t in enumerate(texts)] * 2
    random.Random(1).shuffle(rows)
    columns = (("name", "string"), ("n", "int"))
    path = str(tmp_path / "t")
    files.write_sorted_csv(spark.createDataFrame(rows, "name string, n int"), path, ["name", "n"], file_rows=3)
    got = [tuple(r) for r in files.read_sorted_csv(spark, path, columns).orderBy("row_no").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1]))
    assert got == [(k, *r) for k, r in enumerate(expected, 1)]


def test_release_history_goes_on_after_a_stop(spark, tmp_path):
    d, base = data("sf0.001"), str(tmp_path)
    updates = read_table(spark, d, "batting_updates")
    months = sorted({r[0].strftime("%Y-%m") for r in updates.select("loaded_at").collect()})
    table = base + "/batting"
    # What a run leaves that stops after it stored the table and before its first report.
    keyed_table.replace(read_table(spark, d, "batting"), table, cleaning.KEY, "base")
    first = releases.report_release_history(spark, d, base)
    rows = rows_of(first.collect())
    assert [v.name for v in store.versions(spark, base + "/reports")] == ["base", *months]
    files_before = store.current(spark, table)
    assert rows_of(releases.report_release_history(spark, d, base).collect()) == rows
    assert store.current(spark, table) == files_before
    columns = [c for c, _ in report.REPORT_COLUMNS]
    last = first.where("is_current")
    assert {r.release for r in last.collect()} <= {months[-1]}
    assert rows_of(last.select(columns).collect()) == rows_of(report.report_after_updates(spark, d).select(columns).collect())
    before = report.overlooked_candidates(spark, d).select(columns)
    assert rows_of(first.where(F.col("release") == "base").select(columns).collect()) == rows_of(before.collect())

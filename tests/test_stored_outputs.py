"""Stored outputs: reruns replace, splits are complete, quarantines hold the
rows they should."""

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlens.operators import cleaning, lines, ranking
from cohortlens.plans import batting, report
from cohortlens.sources import files, keyed_table, store
from cohortlens.sources.tables import BATTING, ddl, read_table
from support import data, rows_of


def test_merge_builds_on_the_last_release(spark, tmp_path):
    d, base = data("odd"), str(tmp_path)
    first = batting.merge_batting_updates(spark, d, base)
    again = batting.merge_batting_updates(spark, d, base)
    assert rows_of(first.collect()) == rows_of(again.collect())
    assert len(store.versions(spark, base)) == 2


def test_a_small_release_touches_only_the_files_of_its_keys(spark, tmp_path):
    base = str(tmp_path)
    table, updates = (read_table(spark, data("sf0.001"), n) for n in ("batting", "batting_updates"))
    keyed_table.replace(table, base, cleaning.KEY, groups=64)
    before = keyed_table.read(spark, base, table.schema)
    keys = [tuple(r[k] for k in cleaning.KEY) for r in updates.select(*cleaning.KEY).distinct().limit(3).collect()]
    few = updates.where(F.struct(*cleaning.KEY).isin([F.struct(*map(F.lit, k)) for k in keys]))
    batting.apply_updates(few, base)
    after = keyed_table.read(spark, base, table.schema)
    old, new = set(before.inputFiles()), set(after.inputFiles())
    assert len(new - old) <= 3 and len(old - new) <= 3 and len(old & new) >= 55
    assert rows_of(after.collect()) == rows_of(cleaning.merge_updates(table, few).collect())
    assert rows_of(before.collect()) == rows_of(table.collect())  # the version before stays readable
    batting.apply_updates(updates.limit(0), base)
    assert set(keyed_table.read(spark, base, table.schema).inputFiles()) == new


def test_a_keyed_table_may_lose_all_rows(spark, tmp_path):
    base = str(tmp_path)
    keyed_table.replace(spark.range(5), base, ["id"], groups=2)
    keyed_table.rewrite(base, spark.range(5), lambda rows: rows.where("id > 9"), "id long")
    assert keyed_table.read(spark, base, "id long").count() == 0
    keyed_table.rewrite(base, spark.range(3), lambda rows: rows.union(spark.range(3)), "id long")
    assert keyed_table.read(spark, base, "id long").count() == 3


def test_a_stopped_run_leaves_the_report_before(spark, tmp_path, monkeypatch):
    d, base = data("sf0.001"), str(tmp_path)
    first = rows_of(report.overlooked_candidates(spark, d, base).collect())

    def stops(*args):
        write(*args)
        raise RuntimeError("stopped")

    write = files.write_single_csv
    monkeypatch.setattr(files, "write_single_csv", stops)
    before = store.current(spark, base)
    with pytest.raises(RuntimeError):
        report.overlooked_candidates(spark, d, base)
    assert store.current(spark, base) == before
    monkeypatch.undo()
    assert rows_of(report.overlooked_candidates(spark, d, base).collect()) == first
    assert store.current(spark, base) != before
    assert [v.version for v in store.versions(spark, base)] == [1, 2]
    for v in store.versions(spark, base):
        assert rows_of(files.read_report_csv(spark, v.folder + "/report", report.REPORT_COLUMNS).collect()) == first


def test_earlier_results_stay_readable(spark):
    d = data("odd")
    first = report.overlooked_by_quantile(spark, d, 0.25)
    report.overlooked_by_quantile(spark, d, 0.5).collect()
    assert {r.q for r in first.collect()} <= {0.25}


def test_existing_output_is_never_replaced(spark, tmp_path):
    store.materialize(spark.range(3), str(tmp_path / "t"))
    with pytest.raises(AnalysisException):
        store.materialize(spark.range(5), str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_csv_keeps_spaces(spark, tmp_path):
    rows = [(" ab ", "C", 0.5, 1.0), ("a b", " ", 0.25, 2.0)]
    files.write_single_csv(spark.createDataFrame(rows, "player_id string, most_played_position string, woba double, percentage double"), str(tmp_path / "r"))
    assert rows_of(files.read_report_csv(spark, str(tmp_path / "r"), report.REPORT_COLUMNS).collect()) == rows_of(rows)


@pytest.mark.parametrize("q, n, rank", [(0.07, 100, 7), (0.14, 100, 14), (0.28, 100, 28), (0.55, 100, 55), (0.25, 5, 2), (1.0, 3, 3)])
def test_nearest_rank_of_any_percentile(spark, q, n, rank):
    assert spark.range(n, n + 1).select(ranking.nearest_rank(q, F.col("id"))).first()[0] == rank


def test_validation_split_is_complete(spark, tmp_path):
    d = data("odd")
    batting.validate_batting(spark, d, str(tmp_path))
    # Partition values are discovered as text; read the flag back as boolean.
    stored = spark.read.parquet(store.current(spark, str(tmp_path)) + "/checked").withColumn("clean", F.col("clean").cast("boolean"))
    clean = stored.where(F.col("clean")).drop("clean", "reasons")
    bad = stored.where(~F.col("clean"))
    assert bad.where(F.size("reasons") == 0).count() == 0
    original = read_table(spark, d, "batting")
    assert rows_of(clean.unionByName(bad.drop("clean", "reasons")).collect()) == rows_of(original.collect())


def test_validation_stores_an_empty_quarantine(spark, tmp_path):
    row = ("a", 2000, 1, "T", "L", *[0] * (len(BATTING) - 5))
    spark.createDataFrame([row], ddl(BATTING)).write.parquet(f"{tmp_path}/in/batting.parquet")
    assert batting.validate_batting(spark, f"{tmp_path}/in", f"{tmp_path}/out").isEmpty()
    checked = store.current(spark, f"{tmp_path}/out") + "/checked"
    assert spark.read.parquet(checked + "/clean=false").isEmpty()
    assert spark.read.parquet(checked + "/clean=true").count() == 1


def test_every_line_lands_in_exactly_one_class(spark):
    raw = read_table(spark, data("odd"), "raw_lines")
    c = lines.classify(raw)
    keys = (
        lines.batting_records(c).select("file_name", "line_no")
        .unionByName(lines.appearance_records(c).select("file_name", "line_no"))
        .unionByName(lines.rejects(c).select("file_name", "line_no"))
    )
    assert rows_of(keys.collect()) == rows_of(raw.select("file_name", "line_no").collect())


def test_rows_set_apart_are_rewritten_alone(spark, tmp_path):
    base, schema = str(tmp_path), "id long, part string, n long"
    table = spark.range(3000).selectExpr("id % 1000 as id", "if(id % 7 = 0, null, 'a') as part", "id as n")
    few = table.where("id % 50 = 0").select("id", "part")
    keyed_table.replace(table, base, ["id", "part"], groups=8, apart=few)
    assert rows_of(keyed_table.read(spark, base, schema).collect()) == rows_of(table.collect())
    assert rows_of(keyed_table.read(spark, base, schema, apart=True).collect()) == rows_of(table.where("id % 50 = 0").collect())
    others = set(keyed_table.read(spark, base, schema, apart=False).inputFiles())
    keyed_table.rewrite_apart(spark, base, lambda rows: rows.where("id > 0").withColumn("n", F.lit(5).cast("long")), schema)
    expected = table.where("id > 0").withColumn("n", F.expr("if(id % 50 = 0, 5, n)"))
    assert set(keyed_table.read(spark, base, schema, apart=False).inputFiles()) == others
    assert rows_of(keyed_table.read(spark, base, schema).collect()) == rows_of(expected.collect())
    # Rows set apart are found by a change of any keys, and new keys can be set apart.
    keyed_table.rewrite(base, few.where("id = 100"), lambda rows: rows.where("id != 100"), schema)
    assert keyed_table.read(spark, base, schema, apart=True).count() == 0
    keyed_table.rewrite(base, few.where("id = 150"), lambda rows: rows, schema, apart=True)
    assert {r.id for r in keyed_table.read(spark, base, schema, apart=True).collect()} == {150}
    assert rows_of(keyed_table.read(spark, base, schema).collect()) == rows_of(expected.where("id != 100").collect())

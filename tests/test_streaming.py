"""Streaming jobs on made-up batting files: a restart with the same checkpoint
counts each row once, and late or redelivered update rows change nothing."""

import datetime as dt
from decimal import Decimal

from cohortlens.operators import career, cleaning
from cohortlens.sources.tables import BATTING, BATTING_UPDATES, RAW_LINES, WOBA_WEIGHTS, ddl
from cohortlens.streaming import jobs
from support import rows_of


def weights(spark):
    w = (Decimal("0.700"), Decimal("0.720"), Decimal("0.900"), Decimal("1.250"), Decimal("1.600"), Decimal("2.000"))
    return spark.createDataFrame([(y, None, None, *w, None, None, None, None, None) for y in (2000, 2001)],
                                 ddl(WOBA_WEIGHTS))


def bat(player, year, stint, ab, h):
    row = dict.fromkeys([c for c, _ in BATTING])
    row.update(player_id=player, year_id=year, stint=stint, team_id="T", lg_id="L", ab=ab, h=h, doubles=1,
               triples=0, hr=1, bb=5, ibb=None, hbp=1, sf=None)
    return tuple(row[c] for c, _ in BATTING)


def write_file(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_career_stream_restart_counts_rows_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    chunks = [[bat("a", 2000, 1, 100, 30), bat("b", 2000, 1, 50, 10)],
              [bat("a", 2001, 1, 80, 20), bat("a", 2001, 1, 80, 20)],  # a repeated row counts twice
              [bat("c", 1999, 1, 10, 3)],  # season without weights
              [bat("b", 2001, 2, 70, None)]]
    w = weights(spark)
    for rows in chunks[:2]:
        write_file(spark, rows, ddl(BATTING), src)
    jobs.career_rates_stream(spark, src, w, out).awaitTermination()
    for rows in chunks[2:]:
        write_file(spark, rows, ddl(BATTING), src)
    jobs.career_rates_stream(spark, src, w, out).awaitTermination()  # restart on the same checkpoint
    got = jobs.current_career_rates(spark, out).collect()
    every = spark.createDataFrame([r for c in chunks for r in c], ddl(BATTING))
    assert rows_of(got) == rows_of(career.career_rates(every, w).collect())


def upd(player, stint, ab, change, minute):
    row = dict.fromkeys([c for c, _ in BATTING_UPDATES])
    row.update(player_id=player, year_id=2000, stint=stint, team_id="T", lg_id="L", ab=ab, change=change,
               loaded_at=dt.datetime(2024, 1, 1, 0, minute))
    return tuple(row[c] for c, _ in BATTING_UPDATES)


def test_upsert_stream_ignores_late_and_redelivered_rows(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    base = spark.createDataFrame([bat("a", 2000, 1, 100, 30), bat("a", 2000, 1, 100, 30),
                                  bat("b", 2000, 1, 50, 10), bat("c", 2000, 1, 5, 1)], ddl(BATTING))
    first = [upd("a", 1, 111, "U", 10), upd("b", 1, 0, "D", 10), upd("d", 1, 7, "U", 10)]
    late = [upd("a", 1, 999, "U", 5), upd("a", 1, 111, "U", 10)]  # older version, then a redelivery
    write_file(spark, first, ddl(BATTING_UPDATES), src)
    jobs.batting_upsert_stream(spark, src, out).awaitTermination()
    write_file(spark, late, ddl(BATTING_UPDATES), src)
    jobs.batting_upsert_stream(spark, src, out).awaitTermination()
    got = jobs.current_batting(spark, base, out)
    assert sorted((r.player_id, r.ab) for r in got.collect()) == [("a", 111), ("c", 5), ("d", 7)]
    updates = spark.createDataFrame(first + late, ddl(BATTING_UPDATES))
    assert rows_of(got.collect()) == rows_of(cleaning.merge_updates(base, updates).collect())


def test_upsert_stream_keeps_the_applied_version_when_an_equally_old_one_arrives_later(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    base = spark.createDataFrame([bat("a", 2000, 1, 50, 10)], ddl(BATTING))
    write_file(spark, [upd("a", 1, 100, "U", 10)], ddl(BATTING_UPDATES), src)
    jobs.batting_upsert_stream(spark, src, out).awaitTermination()
    write_file(spark, [upd("a", 1, 999, "U", 10)], ddl(BATTING_UPDATES), src)
    jobs.batting_upsert_stream(spark, src, out).awaitTermination()
    assert [r.ab for r in jobs.current_batting(spark, base, out).collect()] == [100]
    jobs.compact_outputs(spark, out, "upsert")
    assert [r.ab for r in jobs.current_batting(spark, base, out).collect()] == [100]


def test_route_stream_counts_each_line_once(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # Made-up lines of two files.
    write_file(spark, [("f1", 1, "playerID,yearID,AB,H,2B,3B,HR"), ("f1", 2, "a,2000,1,1,0,0,0")], ddl(RAW_LINES), src)
    jobs.route_lines_stream(spark, src, out).awaitTermination()
    write_file(spark, [("f2", 1, "junk"), ("f1", 3, "a,2001,x,1,0,0,0")], ddl(RAW_LINES), src)
    jobs.route_lines_stream(spark, src, out).awaitTermination()
    got = sorted(tuple(r) for r in jobs.routed_file_counts(spark, out).collect())
    assert got == [("f1", 1, 0, 2), ("f2", 0, 0, 1)]


def test_compaction_keeps_results(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    w = weights(spark)
    chunks = [[bat("a", 2000, 1, 100, 30)], [bat("a", 2001, 1, 80, 20), bat("b", 2000, 1, 50, 10)],
              [bat("a", 2001, 2, 10, 5)]]
    for rows in chunks[:2]:
        write_file(spark, rows, ddl(BATTING), src)
    jobs.career_rates_stream(spark, src, w, out).awaitTermination()
    assert jobs.compact_outputs(spark, out, "career") is not None
    write_file(spark, chunks[2], ddl(BATTING), src)
    jobs.career_rates_stream(spark, src, w, out).awaitTermination()
    every = spark.createDataFrame([r for c in chunks for r in c], ddl(BATTING))
    assert rows_of(jobs.current_career_rates(spark, out).collect()) == rows_of(career.career_rates(every, w).collect())

    usrc, uout = str(tmp_path / "usrc"), str(tmp_path / "uout")
    base = spark.createDataFrame([bat("a", 2000, 1, 100, 30), bat("b", 2000, 1, 50, 10)], ddl(BATTING))
    first = [upd("a", 1, 111, "U", 10)]
    later = [upd("b", 1, 0, "D", 20), upd("a", 1, 5, "U", 1)]  # a delete, and a stale version
    write_file(spark, first, ddl(BATTING_UPDATES), usrc)
    jobs.batting_upsert_stream(spark, usrc, uout).awaitTermination()
    jobs.compact_outputs(spark, uout, "upsert")
    write_file(spark, later, ddl(BATTING_UPDATES), usrc)
    jobs.batting_upsert_stream(spark, usrc, uout).awaitTermination()
    got = jobs.current_batting(spark, base, uout).collect()
    want = cleaning.merge_updates(base, spark.createDataFrame(first + later, ddl(BATTING_UPDATES))).collect()
    assert rows_of(got) == rows_of(want)

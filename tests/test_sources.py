"""Round trips of the scans and sinks through fresh folders, and the text
routing and formatting rules on made-up lines."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlens.functions.formatting import fixed, report_line
from cohortlens.operators import lines
from cohortlens.sources import files, loader
from cohortlens.sources.tables import BATTING
from support import data


def test_malformed_number_fails_the_typed_read(spark, tmp_path):
    # A made-up ballot year with a letter in it.
    spark.createDataFrame([("a", "1999"), ("b", "19x9")], "id string, year string").write.csv(str(tmp_path / "csv"), header=True)
    read = files.read_csv_typed(spark, str(tmp_path / "csv"), [("id", "string"), ("year", "int")])
    with pytest.raises(Exception, match="year is not of type int: 19x9"):
        read.collect()


def test_numbers_beyond_the_int_range_are_set_aside(spark):
    # Made-up lines: the greatest int, one more, an 11-digit count, and long digits in a field that is not read.
    texts = ["p1,2000,2147483647,1,0,0,0", "p1,2000,2147483648,1,0,0,0", "p1,2000,5,12345678901,0,0,0",
             "p12345678901,1999" + ",1" * 14 + ",12345678901" + "," * 5]
    raw = spark.createDataFrame([("f", k, t) for k, t in enumerate(texts)], "file_name string, line_no long, line string")
    assert [r.kind for r in lines.classify(raw).orderBy("line_no").collect()] == ["batting", "bad_value", "bad_value", "appearance"]


def test_single_csv_report_is_sorted_and_never_replaced(spark, tmp_path):
    df = spark.createDataFrame([("b", "C", 0.3, 50.0), ("a", "OF", 0.4, 25.0)],
                               "player_id string, most_played_position string, woba double, percentage double")
    path = str(tmp_path / "r")
    files.write_single_csv(df, path, [F.col("player_id")])
    with pytest.raises(AnalysisException):
        files.write_single_csv(df.limit(0), path, [F.col("player_id")])
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0])).read().splitlines()
    assert text[0] == "player_id,most_played_position,woba,percentage"
    assert [t.split(",")[0] for t in text[1:]] == ["a", "b"]


def test_fixed_rounds_the_exact_binary_value():
    assert fixed(2.675, 2) == "2.67"  # 2.67499999... in binary
    assert fixed(28.125, 2) == "28.13"  # an exact tie goes away from zero
    assert fixed(-28.125, 2) == "-28.13"
    assert fixed(0.1, 6) == "0.100000"


def test_report_line(spark):
    df = spark.createDataFrame([("p", "C", 0.2665625, 28.125)], "a string, b string, w double, p double")
    # 0.2665625 is stored just below the tie, 28.125 exactly on it.
    assert df.select(report_line(F.col("a"), F.col("b"), F.col("w"), F.col("p"))).first()[0] == "p,C,0.266562,28.13"


def test_line_routing(spark):
    made_up = [
        ("f", 1, "playerID,yearID,AB,H,2B,3B,HR"),
        ("f", 2, "  abc01,2001,500,150,30,5,20\r"),
        ("f", 3, "abc01,2002,,10,0,0,+1"),
        ("f", 4, "\t"),
        ("f", 5, "abc01,2003,NA,1,0,0,0"),
        ("f", 6, "abc01,2003,1,0"),
        ("f", 7, "x,1999," + ",".join(["1"] * 14) + ",,,,tm,lg,note"),
        ("f", 8, "x,1999," + ",".join(["3.0"] * 14) + ",,,,tm,lg,note"),
    ]
    c = lines.classify(spark.createDataFrame(made_up, "file_name string, line_no bigint, line string"))
    bat = {r.line_no: r for r in lines.batting_records(c).collect()}
    assert sorted(bat) == [2, 3]
    assert (bat[2].player_id, bat[2].ab, bat[3].ab, bat[3].hr) == ("abc01", 500, None, 1)
    app = lines.appearance_records(c).collect()
    assert [r.line_no for r in app] == [7] and app[0].g_dh == 1
    rej = {r.line_no: r.reason for r in lines.rejects(c).collect()}
    assert rej == {1: "header", 4: "blank", 5: "bad_value", 6: "field_count", 8: "bad_value"}

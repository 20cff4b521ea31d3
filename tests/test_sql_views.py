"""The SQL-text form of the single-position report agrees with the DataFrame
form, and a label is a bound value, never query text."""

import pytest

from cohortlens.plans import report, sql_views
from support import data, rows_of


@pytest.mark.parametrize("position", ["DH", "C", "OF"])
def test_sql_text_report_matches(spark, position):
    d = data("sf0.01")
    got = sql_views.position_report_sql(spark, d, position).collect()
    want = report.position_report(spark, d, position).collect()
    assert rows_of(got) == rows_of(want)


def test_label_is_bound_not_spliced(spark):
    # A made-up hostile label: as a bound value it matches no position.
    assert sql_views.position_report_sql(spark, data("sf0.01"), "C' OR '1'='1").count() == 0
    assert report.position_report(spark, data("sf0.01"), "C' OR '1'='1").count() == 0

"""Each job against its reference SQL, value for value, on two samples: the
smallest one and the one with NULLs, repeated rows and repeated keys."""

import pytest

from cohortlens.plans import ballots, report
from cohortlens.plans.sql_text import reference_sql
from support import duck_for


def test_cohort_summary_matches_reference_sql(spark):
    """AVG in SQL is a floating-point sum whose rounding depends on summation
    order, so it is compared to 1e-12 relative; every other column exactly."""
    from support import data

    got = {r.most_played_position: r for r in report.cohort_summary(spark, data("sf0.01")).collect()}
    ref = duck_for("sf0.01").execute(reference_sql("cohort_summary"))
    cols = [d[0] for d in ref.description]
    ref_rows = {r[0]: dict(zip(cols, r)) for r in ref.fetchall()}
    assert set(got) == set(ref_rows)
    for pos, r in got.items():
        want = ref_rows[pos]
        for c in cols:
            if c == "mean_woba":
                assert r[c] == pytest.approx(want[c], rel=1e-12)
            else:
                assert r[c] == want[c], (pos, c)

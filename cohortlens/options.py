"""Report options and the presets of the four report variants.

The analysis has been written with several rule sets over the years; each
difference is one option here, so a single plan serves all variants.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Position labels in the default tie order: on equal career games the label
# earlier in this list wins.
TIE_ORDER_DH_FIRST = ("C", "P", "1B", "2B", "3B", "SS", "DH", "OF")
TIE_ORDER_OF_FIRST = ("C", "P", "1B", "2B", "3B", "SS", "OF", "DH")

# Positions the report covers, in report order.  Pitchers are never reported.
REPORTED_POSITIONS = ("C", "OF", "1B", "2B", "3B", "SS")
REPORTED_WITH_DH = ("C", "OF", "1B", "2B", "3B", "SS", "DH")


@dataclass(frozen=True)
class ReportOptions:
    """Rules of one report.

    positions        labels reported, in output order
    tie_order        priority of labels when career games tie
    outfield         'parts' sums g_lf+g_cf+g_rf per row, 'total' uses g_of
    null_counts      'skip' drops a row's num/den term when an input is NULL
                     (ibb, hbp, sf still count 0); 'zero' reads every NULL as 0
    zero_rate        rate when the denominator sum is 0: 0.0, or None for NULL
    cohort_category  None: any 'Y' ballot; else the 'Y' ballot must carry it
    last_year_from   'batting' (weighted rows) or 'appearances'
    cutoff           cohort and candidates must have last_year < cutoff
    min_ab           candidates need total_ab > min_ab
    quantile         threshold is the cohort value at rank ceil(q * n)
    """

    positions: tuple[str, ...] = REPORTED_POSITIONS
    tie_order: tuple[str, ...] = TIE_ORDER_DH_FIRST
    outfield: str = "parts"
    null_counts: str = "skip"
    zero_rate: float | None = 0.0
    cohort_category: str | None = None
    last_year_from: str = "batting"
    cutoff: int = 2017
    min_ab: int = 4000
    quantile: float = 0.25

    def with_(self, **changes) -> "ReportOptions":
        return replace(self, **changes)


DEFAULT = ReportOptions()

# Designated hitters reported, an inducted-as-player cohort, outfield from the
# g_of column, NULL counts read as 0 and a NULL rate when nothing was counted.
PLAYERS_ONLY = ReportOptions(
    positions=REPORTED_WITH_DH,
    outfield="total",
    null_counts="zero",
    zero_rate=None,
    cohort_category="Player",
)

# As PLAYERS_ONLY, but the last season comes from appearances, OF wins position
# ties over DH and an empty denominator gives 0.0.
BY_APPEARANCE = PLAYERS_ONLY.with_(
    tie_order=TIE_ORDER_OF_FIRST,
    zero_rate=0.0,
    last_year_from="appearances",
)

"""cohortlens: compare careers against a benchmark cohort, on Spark.

From season-level batting, fielding appearances, yearly run-value weights and
Hall of Fame ballots, the library computes career weighted on-base averages
(wOBA), gives each player a primary position, finds a nearest-rank percentile
threshold for each position's inductees and reports the overlooked players who
clear it, with the share of inductees they outperform.

Every step is a ``DataFrame -> DataFrame`` function planned by Catalyst:

* ``functions``  column expressions (rates, lenient parsing, formatting, search)
* ``sources``    typed table loaders, CSV / text / JSON / JDBC scans and sinks
* ``operators``  reusable relational building blocks (career sums, positions,
                 ballots, cohort ranking, cleaning and merging)
* ``plans``      the named jobs, each ``(spark, input_dir) -> DataFrame``
* ``streaming``  incremental versions of the ingest and career jobs
"""

from cohortlens.options import ReportOptions

__all__ = ["ReportOptions"]

"""stayflow: reservation analytics for a resort, as Spark DataFrame jobs.

The package answers the questions a lodging and safari booking desk asks of its
data - availability over date ranges, seat capacity per safari slot, price
quotes, booking and payment state changes, listings and revenue reports - over
whole tables and streams instead of one HTTP request at a time.

Layout:

* ``sources``    declared schemas, typed reads and atomically published snapshots
* ``functions``  column expressions shared by the jobs (missing values, overlap, JSON, money)
* ``operators``  the jobs themselves: DataFrames in, DataFrames out
* ``plans``      one function per named query binding a table folder to its standard parameters
* ``streaming``  Structured Streaming jobs over the change feeds and the access log
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

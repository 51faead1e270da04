"""Weighted tabulation of household labour-survey microdata on Spark.

The package estimates population totals, shares and design-based standard
errors from person records that carry survey weights, and lays the results
out as report tables.  Every job is a DataFrame plan: Spark reads the Parquet
inputs, pushes filters and column choices into the scan, aggregates on the
executors, and shuffles only partial aggregates wherever the result allows.

Layout:

* ``sources``    readers for the delivered inputs (person rows, fixed-width
                 records, published series, layouts, state shapes) and writers
                 for result tables.
* ``functions``  Column-to-Column helpers: recodes, labels, bins, text folding,
                 dates and safe arithmetic.
* ``operators``  survey estimation (tallies, replicate and linearised standard
                 errors, post-stratification) and table shaping (shares,
                 widening, stacking, ordering).
* ``plans``      the analyses, each a function ``(spark, root, ...)`` that
                 returns a DataFrame.
* ``streaming``  Structured Streaming versions of the ingest, parse and
                 running-tally jobs.
"""

DEFAULT_YEAR = 2022
DEFAULT_QUARTER = 4

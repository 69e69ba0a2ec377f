"""ordermart: a Spark-native mart for retail order lines.

The package turns a store's daily order-line export into a cleaned silver
table, customer, product and geography dimensions, order-line and
profitability facts, and data-quality reports, all as lazy DataFrame plans
that Catalyst optimises and the cluster executes.

Layout:

* ``functions``  column expressions (casing, trimming, rounding, dates, derived measures)
* ``sources``    export readers, header normalisation, schema inference, table publishing
* ``operators``  DataFrame -> DataFrame transforms: cleaning, marts, checks, reports, models
* ``plans``      jobs that chain operators into refreshes and named reports over a data folder
* ``streaming``  Structured Streaming versions of the cleaning, dedup, merge and revenue jobs
"""

__version__ = "0.1.0"

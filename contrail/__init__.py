"""contrail: a PySpark library for building and analysing an airline on-time warehouse.

The package loads pipe-delimited flight files (keeping an account of every
rejected line), profiles and cleans the staged records, builds a star schema of
one fact table and airline, airport and calendar dimensions, checks the result
against data-quality rules and answers delay, cancellation, route and trend
questions.  Every operator is a plain DataFrame or Column transformation, so
Catalyst plans it and the work runs on the cluster.

Layout:

* ``contrail.functions`` - Column -> Column cleansing rules and metric expressions.
* ``contrail.sources``   - landed-file readers, the tolerant bulk loader and table sinks.
* ``contrail.operators`` - dimension builders, slowly changing dimensions, quality checks.
* ``contrail.plans``     - the fact table, the wide view, reports and runnable jobs.
* ``contrail.streaming`` - incremental loading and continuously maintained statistics.
"""

__version__ = "0.1.0"

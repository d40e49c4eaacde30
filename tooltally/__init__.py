"""Lending-library analytics on Spark.

The package turns raw exports of a membership-based lending library (members,
inventory, loan segments, ledger lines) into typed tables and the reports a
library board and its volunteers use: activity, retention, overdue and lost
items, stock utilisation, repair priorities, revenue and opening-hour demand.

Layout:

* ``functions`` - column expressions (parsing, flags, calendars, hashing).
* ``operators`` - table-level jobs, each a ``DataFrame -> DataFrame`` function.
* ``sources``   - readers for landed exports and atomic table writers.
* ``plans``     - ready-made reports that read a folder of tables.
* ``streaming`` - incremental maintenance of loans, renewals and revenue.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]

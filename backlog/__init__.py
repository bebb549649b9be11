"""Backlog reporting on Spark.

Turns dated, messy exports of class sessions whose student results are still
pending into one row per session, cleans teacher names, attaches a monthly
roster, pivots the backlog by teacher and month, routes the detail to area
tabs, checks that nothing was lost and writes the report.  Everything is
expressed with DataFrame operations so the same code runs on a laptop or a
cluster.

Sub-packages:

* ``functions`` - ``Column -> Column`` helpers (name cleaning, dates, labels).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (dedup, joins,
  pivots, routing, distributed row numbering).
* ``sources``   - readers and writers (tables, raw export text, report sink).
* ``plans``     - the reports and analyses built from the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""starcube: star-schema ETL and OLAP reporting on Apache Spark.

The package turns weekly retail scan exports into a small star schema (five
dimensions plus an optional city dimension, and one fact table partitioned by
year), checks its integrity, and answers OLAP questions over it: roll-up,
drill-down, slice, dice, top-k, running totals and period comparisons.

Every step is a function from DataFrames to DataFrames built from Spark's own
expressions, so the same code runs on a laptop session or on a cluster.

Layout:

- ``functions``: column expressions (missing-value tokens, strict casts, text folding).
- ``sources``: readers and writers (raw export, staged CSV, warehouse tables, text report).
- ``operators``: schema-agnostic operators (cleaning, surrogate keys, lookups,
  data-quality rules, OLAP building blocks).
- ``plans``: the scan-data jobs composed from the operators (staging, dimensions,
  fact load, cube, reports).
- ``streaming``: the same load and reports fed by Structured Streaming.
- ``jobs``: one runnable function per job, taking a session and a folder of input tables.
"""

__version__ = "0.1.0"

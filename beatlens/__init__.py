"""beatlens: incident analytics on Spark.

The library reads crime report exports and their lookup tables (police
stations, ZIP incomes, reverse geocodes), types them once at the boundary, and
answers questions about them as lazy DataFrame plans built from Spark
built-ins: busiest months and parts of the day, victim descent in the richest
and poorest ZIP codes, distances to assigned and nearest stations, data-quality
audits, rollups, and running counts over a stream of new reports.

Subpackages:

* ``sources``   - reading and typing the raw exports and dimension tables.
* ``functions`` - Column expressions (parsing, labels, great-circle distance)
  and the Pandas UDF wrappers for caller-supplied per-row functions.
* ``operators`` - reusable DataFrame operators (ranking, station matching,
  audits, keyed merges).
* ``plans``     - the analyses, each a function of typed DataFrames.
* ``streaming`` - Structured Streaming versions of the ingest and counts.
* ``jobs``      - one entry per analysis taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]

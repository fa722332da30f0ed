"""Trend analytics over code-hosting activity logs, built on Spark DataFrames.

Packages: ``schema`` (declared schemas), ``functions`` (column helpers),
``sources`` (scans and sinks), ``operators`` (cleaning, trend analyses,
account portfolios, report tables, seeded draws), ``plans`` (ready jobs and
pipelines) and ``streaming`` (landed-file ingest and running aggregates).
"""

__version__ = "0.1.0"

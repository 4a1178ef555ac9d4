"""ledgerflow: company filing analytics on Spark.

The package turns landed filing documents (filing-index pages, report
manifests and report pages) into stored filing metadata and raw statement
cells, normalizes those cells into typed long facts, and computes multi-year
histories, restatement views, consistency checks and financial measures for
every company at once.

Layout:

* ``sources``    typed readers for the stored tables and the landed documents
* ``functions``  column expressions (text cleaning, slugs, dates, amounts)
* ``operators``  DataFrame -> DataFrame building blocks, one module per area
* ``plans``      jobs that write: ingest, normalize, repair, with rejects
* ``streaming``  Structured Streaming versions of the landing jobs
* ``queries``    one function per named query, each ``(spark, root)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

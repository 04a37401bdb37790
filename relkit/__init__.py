"""relkit: relational table jobs written on the Spark DataFrame API.

The package answers the questions of a small relational teaching domain (a world
atlas, a community site, a film list, a clinic, a course site and a book catalogue)
as Spark plans: filters, joins, subqueries, aggregates, ordering, scalar functions,
views, row changes, constraint checks, schema changes, file layout, statistics,
recommenders and streaming ingestion.

Sub-packages:

* ``sources``   - reading the raw tables, declared schemas, catalog and scratch storage
* ``functions`` - Column-level helpers built from Spark built-ins
* ``operators`` - DataFrame-to-DataFrame building blocks (ranking, hierarchy, keys, ...)
* ``plans``     - the named jobs, one function per job taking ``(spark, base_dir)``
* ``streaming`` - Structured Streaming jobs over arriving visit and feedback files
"""

__version__ = "0.1.0"

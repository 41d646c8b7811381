"""larder: Spark jobs for a meal-kit business's customer, location, preference,
website and order data.

The package is layered:

* ``larder.sources``   - declared table schemas and readers.
* ``larder.functions`` - column expressions (key cleaning, great-circle miles,
  JSON payload fields, whole-second arithmetic).
* ``larder.operators`` - reusable DataFrame -> DataFrame building blocks
  (deduplication, top-n per group, grid nearest neighbour, tag handling,
  session aggregates).
* ``larder.plans``     - the reports and data-quality queries composed from them.
* ``larder.streaming`` - continuous and incremental loads of the event log.
* ``larder.queries``   - one function per named query, taking ``(spark, root)``.
* ``larder.jobs``      - jobs that write query results as tables.
"""

__version__ = "0.1.0"

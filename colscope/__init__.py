"""colscope: column profiling, semantic column typing and service-request
analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - readers that turn raw inputs (value/frequency extracts,
  tab-separated dataset lines, catalogs, manifests, dictionaries, profile
  documents) into DataFrames, and writers for the result documents.
* ``functions`` - Column-expression builders: data-type inference, regex
  rules, 12-hour timestamp parsing and the Arrow-batched similarity scorer.
* ``operators`` - DataFrame -> DataFrame building blocks (profiling,
  type itemsets, fuzzy matching, labelling, cleaning, aggregates, sketches).
* ``plans``     - end-to-end jobs over named tables: each takes
  ``(spark, root)`` where ``root`` is a folder of ``<table>.parquet``.
* ``streaming`` - Structured Streaming versions of the request jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

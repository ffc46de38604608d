"""quarry: analytics and data-engineering jobs written as Spark DataFrame functions.

The package is organised by what the code is:

* ``quarry.functions``  - Column-level helpers (text, dates, numbers, nested documents).
* ``quarry.operators``  - DataFrame-to-DataFrame building blocks (versioning, numbering,
  profiling, checks, time spines, change application, text, machine learning).
* ``quarry.sources``    - readers and writers for landed files, 
  databases and XML event records.
* ``quarry.streaming``  - Structured Streaming jobs (incremental upsert, outbox, change feed).
* ``quarry.plans``      - the named jobs: each takes ``(spark, root)`` where ``root`` is the
  folder holding the input Parquet tables, and returns a DataFrame.
"""

__version__ = "0.1.0"

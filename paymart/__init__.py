"""paymart: daily staging and mart jobs for multi-currency payments data, on Spark.

The package is organised the way the data flows:

* ``sources``    read source replicas (files or JDBC), landed CSV records, and write CSV chunks;
* ``functions``  column expressions shared by every job (dates, money, text);
* ``operators``  DataFrame-to-DataFrame steps: conform, de-duplicate, upsert, check, aggregate;
* ``plans``      whole jobs and reports built from the operators (staging, mart refresh, backfill);
* ``streaming``  Structured Streaming versions of staging and monitoring.

Every transformation is declarative DataFrame code so that Catalyst can prune columns,
push filters to the Parquet scan and choose join strategies at run time (AQE).
"""

__version__ = "0.1.0"

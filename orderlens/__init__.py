"""orderlens: e-commerce order analytics and review prediction on Apache Spark.

The library turns raw order, item, product, payment and review tables into
one cleaned feature row per order, trains Spark MLlib classifiers that predict
whether an order will receive a positive review (score 4-5), scores new
orders, and reports model and business summaries as DataFrames.

Sub-packages:

* ``sources``   - declared schemas, readers and writers for the raw tables.
* ``functions`` - ``Column`` builders for parsing and per-order features.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning,
  rollups, review selection, profiling, evaluation, skew-aware joins).
* ``plans``     - end-to-end jobs: base tables, model table, models, reports.
* ``streaming`` - Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"

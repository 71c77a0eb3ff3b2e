"""riskdesk: commodity storage and retail credit risk analytics on Apache Spark.

The package is organised by role:

* ``riskdesk.sources``   typed reads of the raw tables, validation, quarantine and
  the curated tables built from them (prices, loan book, external scores), plus the
  output store helpers that write result tables.
* ``riskdesk.functions`` column expressions (date parsing, month-end arithmetic,
  half-even rounding, ratings, thresholds, the seeded hold-out hash).
* ``riskdesk.operators`` DataFrame -> DataFrame operators: storage-contract
  valuation, price-series analytics, loan profiling, credit losses, model
  metrics and probability-of-default models.
* ``riskdesk.plans``     named jobs of the form ``job(spark, data_dir)`` that read
  the raw tables of a data folder and return a result DataFrame.
* ``riskdesk.streaming`` Structured Streaming versions of the upsert jobs.
"""

__version__ = "0.1.0"

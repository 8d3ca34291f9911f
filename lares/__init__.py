"""lares: weighted household-survey analytics on Spark.

The package turns raw survey deliveries (households, persons, text person
files, saved price-index responses, region boundaries) into calibrated,
constant-price analysis tables and estimates of housing demand, with
bootstrap uncertainty, map-ready tables and locale-aware exports.

Layout:

* ``lares.sources``   readers and cleaners for each delivered table, and writers
* ``lares.functions`` column expressions (recodes, bands, dates, strict aggregates)
* ``lares.operators`` survey design, calibration, replicates, estimates, reshaping,
  geometry and skew-safe ordering
* ``lares.plans``     the analyses, each a function ``(spark, data_dir) -> DataFrame``
* ``lares.streaming`` incremental and streaming versions of the ingest and demand jobs
"""

__version__ = "0.1.0"

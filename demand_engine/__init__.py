"""demand_engine: hourly demand forecasting and tabular classification on Spark.

The package is a library of ``DataFrame -> DataFrame`` operators and ``pyspark.ml``
pipelines:

* ``sources``   - declared schemas, table readers and writers, CSV, snapshots,
  fingerprints and model persistence.
* ``functions`` - column expressions (hour flooring, calendar fields, cyclic
  encodings, rounding, a stable sigmoid).
* ``operators`` - the data steps: trip de-duplication and hourly counts, weather
  and holiday enrichment, row-offset lags, data-quality audits, profiles,
  splits, models and evaluation.
* ``plans``     - named jobs that read a folder of tables and compose the
  operators into the published outputs.
* ``streaming`` - incremental refresh of the hourly counts and streaming
  request scoring.
"""

__version__ = "0.1.0"

"""riskweave: transaction analytics and customer risk scoring on Spark.

The package turns a table of payment transactions into profiles, customer
features, a proxy risk label, trained tree ensembles and scores. Every job is
a DataFrame plan: Spark partitions, shuffles and optimises the work.

Layout:

* ``sources``   - reading and writing tables (Parquet, CSV), versioned tables
  and the model store.
* ``functions`` - column expressions: text parsing, date parts, clamps.
* ``operators`` - DataFrame -> DataFrame building blocks (profiling, WoE,
  RFM, sampling, metrics, request validation, ingest).
* ``plans``     - whole jobs over a folder of tables: feature pipelines,
  training, scoring and report jobs.
* ``streaming`` - Structured Streaming jobs for ingest and scoring.
"""

__version__ = "0.1.0"

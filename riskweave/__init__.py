"""riskweave: customer risk scoring for payment transactions on Apache Spark.

The package profiles a transactions table, builds customer and calendar
features, imputes and scales them, segments customers by recency, frequency
and monetary value to derive a proxy high-risk label, tunes and compares
classifiers on that label, and scores tables or streams of requests with a
registered model.  Everything runs as DataFrame, Spark ML or Structured
Streaming jobs; only fitted statistics and model parameters reach the driver.

Layout:

* ``functions``  column expressions shared by every job (missing values,
  UTC calendar parts, seeded hashing, the logistic score);
* ``sources``    table readers with declared schemas and the CSV reader/writer;
* ``operators``  DataFrame-to-DataFrame operators and Spark ML stages;
* ``plans``      the runnable jobs, each a function of ``(spark, tables_dir)``;
* ``streaming``  Structured Streaming jobs and their keyed output tables.
"""

__version__ = "0.1.0"

"""Spark-native analytics for bank transactions and credit-default risk.

The package turns a raw transaction ledger into labelled per-customer
features, reports data-quality problems, profiles amounts and descriptions,
validates and scores scoring requests with linear default models, keeps an
incremental feature store, and monitors the scoring service.  Everything is
expressed with DataFrames, Spark SQL functions, MLlib and Structured
Streaming so that the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``   -- declared-schema readers and writers for the tables.
* ``functions`` -- Column -> Column helpers (text cleaning, money, JSON).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs that read tables from a folder.
* ``streaming`` -- Structured Streaming jobs (scoring, metrics, features).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""parcelcast: house-price data preparation and regression on Apache Spark.

The library cleans delivered property-sale records, derives model features,
trains and compares MLlib regressors, tracks runs and scores listings. Every
operator is a DataFrame transformation or a Spark ML stage, so each job runs
unchanged from a laptop session to a large cluster.

Subpackages:

* ``functions`` - column expressions (ages, sums, ratios, labels, hashing).
* ``operators`` - reusable table operators (quantiles, vocabularies,
  de-duplication, data quality, splits, upserts, ML stages).
* ``sources`` - reading and writing named datasets from declarative specs.
* ``plans`` - the jobs: cleaning, features, training, tracking, scoring, reports.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"

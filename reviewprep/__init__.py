"""Turn raw product reviews into model-ready features with Apache Spark.

``functions``  column expressions: text cleaning, strict parsing, feature encodings
``operators``  schema-agnostic DataFrame operators: modes, imputation, joins, profiling
``sources``    CSV shards, JSON lookups, Parquet tables and the per-split sinks
``plans``      review processing jobs built from these components
``models``     helpfulness and marketplace models
``streaming``  streaming jobs that process new data as it arrives
``queries``    predefined queries that run all of the above on a directory of Parquet tables
"""

__version__ = "0.2.0"

"""layerkit: layered batch ingestion and data quality on Spark.

Staging files become a raw layer (Avro) and two master layers (Parquet),
all partitioned by run date, with gates, quarantine, contracts,
reconciliation, run-log replay, analytics and streaming loads built from
Spark DataFrame operations.
"""

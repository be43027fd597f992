"""Readers and writers: staging CSV, Avro and Parquet layers, the feed tables and shared storage."""

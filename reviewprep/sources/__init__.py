"""Readers and writers: data folders, CSV shards, JSON lookups, Parquet tables and split outputs."""

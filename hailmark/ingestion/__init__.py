"""Ingestion metadata: the file catalog, the ingest log and the storage listing.

All functions take DataFrames, so the catalog and log can come from either Parquet or JDBC.
"""

"""Data ingestion and storage: API responses, uploads, bronze files and Parquet tables."""

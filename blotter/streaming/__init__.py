"""Incremental ingest of arriving report files."""

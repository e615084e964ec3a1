"""Readers and writers: typed table scans, curated ingest, CSV and ZIP sources, exports."""

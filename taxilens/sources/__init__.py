"""Ingest of delivered text: trip feed lines, price sheets, catalog text tables
and partitioned columnar storage."""

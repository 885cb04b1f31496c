"""Readers and writers for tables, CSV files, deliveries, buckets and intermediate results."""

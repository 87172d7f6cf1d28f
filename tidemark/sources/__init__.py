"""Readers and writers for Parquet tables, CSV deliveries, exports and catalog tables."""

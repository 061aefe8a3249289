"""Warehouse jobs: dimensions, the call log, marts, finance and data quality."""

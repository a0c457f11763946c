"""Readers that load tables, CSV exports and workbooks using declared schemas."""

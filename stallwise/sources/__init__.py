"""Readers and writers: project tables, survey CSV files, plan request bodies."""

from stallwise.sources.tables import read_table, TABLE_SCHEMAS

__all__ = ["read_table", "TABLE_SCHEMAS"]

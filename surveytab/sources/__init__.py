"""Readers for the delivered inputs and writers for result tables."""

from surveytab.sources.tables import read_table

__all__ = ["read_table"]

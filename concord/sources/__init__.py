"""Readers: Parquet tables by name, one table from several systems, JDBC."""

from concord.sources.tables import read_table
from concord.sources.systems import KNOWN_SYSTEMS, select_systems, tag_systems

__all__ = ["read_table", "KNOWN_SYSTEMS", "select_systems", "tag_systems"]

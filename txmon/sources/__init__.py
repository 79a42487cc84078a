"""Sources and sinks: registry tables, headed text files, ledger snapshots, JDBC and scratch folders."""

from txmon.sources.tables import Registry, read_table

__all__ = ["Registry", "read_table"]

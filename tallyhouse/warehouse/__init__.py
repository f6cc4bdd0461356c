"""Parquet-backed tables with atomic commits.

Plain Parquet has no transactions, and a failed overwrite leaves a table empty. Rows are therefore
always written to a new folder first, and become visible when a small commit record that points to
the folder is created. Existing files are never overwritten or deleted.
"""

from tallyhouse.warehouse.audit import Run, TableLoad
from tallyhouse.warehouse.constrained import AppendResult, ConstrainedTable
from tallyhouse.warehouse.editions import Editions
from tallyhouse.warehouse.keyed import KeyedTable
from tallyhouse.warehouse.snapshots import Snapshot, Warehouse
from tallyhouse.warehouse.striped import StripedTable
from tallyhouse.warehouse.versioned import VersionedTable

__all__ = [
    "AppendResult",
    "ConstrainedTable",
    "Editions",
    "KeyedTable",
    "Run",
    "Snapshot",
    "StripedTable",
    "TableLoad",
    "VersionedTable",
    "Warehouse",
]

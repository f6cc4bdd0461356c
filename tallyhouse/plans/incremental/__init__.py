"""Derive the current state of transactions from their versions and tombstones."""

"""Name-based record linkage for records that have no shared id."""

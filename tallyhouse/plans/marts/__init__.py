"""The star schema built from the staged tables, and the reports that query it."""

"""Data quality checks on loaded data. Violations are returned as rows, never raised as errors."""

"""Load, clean, check and report on ERP sales extracts with Apache Spark."""

__version__ = "0.1.0"

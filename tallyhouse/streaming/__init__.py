"""Structured Streaming jobs that process files from a landing folder.

Changes can reach an ERP extract months late and must still be processed, so no job here sets a
watermark. To avoid unbounded growth of Spark's state store, per-transaction and per-line state is
kept in partitioned tables instead, and each micro-batch reads only the partitions it affects.
"""

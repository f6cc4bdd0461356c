"""Jobs, organized by subject area.

A job is a function ``(spark, source, ...)`` that returns a DataFrame. ``source`` is a warehouse or
a directory of Parquet tables. Jobs that write tables put them under their ``output`` directory, or
under a new scratch directory if none is given. Each job's DataFrame transformations are defined
alongside it so they can be reused on other inputs.
"""

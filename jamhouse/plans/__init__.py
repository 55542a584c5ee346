"""Warehouse jobs and reports.

Each module defines its logic as functions on DataFrames or on a :class:`~jamhouse.sources.warehouse.Warehouse`,
followed by ``(spark, data_dir)`` entry points that run it on an input directory. Entry points that write tables
create a new warehouse under ``spark.checkpoint.dir`` and return the data read back from it.
"""

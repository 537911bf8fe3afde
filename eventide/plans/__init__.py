"""Batch jobs of ``(spark, folder)`` over a folder of log tables, with SQL statements of their results."""

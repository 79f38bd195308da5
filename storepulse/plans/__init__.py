"""Batch jobs. Each takes a SparkSession and an input directory (see `sources.feeds`) and returns its main table.

Jobs that publish tables also take an output directory. `sql/` reimplements the jobs in DuckDB SQL, as an
independent reference that the tests compare against.
"""

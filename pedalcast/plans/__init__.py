"""Jobs over a data folder: each reads the named tables, composes operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
"""

"""Whole jobs and report queries over a data folder.

Each public function takes ``(spark, data_dir)`` plus keyword parameters,
reads the tables it needs from ``data_dir`` and returns a DataFrame.
"""

"""Jobs: each reads the input tables from a data folder, runs operators and writes its outputs.

Every job takes ``(spark, data_dir)`` and returns the DataFrame it produced;
table outputs go under the session warehouse unless a ``root`` is given.
"""

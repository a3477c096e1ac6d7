"""Jobs that transform raw extracts into published abstracts.

A job is a function of ``(spark, source)``, where ``source`` is a directory of tables or a mapping of
table names to DataFrames. The ``with_*`` functions are transformations shared across jobs: each adds
columns to a DataFrame of encounters, and Spark prunes those that a job doesn't select.
"""

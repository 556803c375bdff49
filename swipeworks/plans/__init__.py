"""Ready-to-run queries: each takes `(spark, data_dir)` and returns a DataFrame.

A plan reads the extracts in `data_dir` and composes jobs and reports. Any additional arguments
default to typical values. Plans that write tables use a temporary warehouse in the cluster's
shared directory, so running one never touches production tables.

Each module has a companion `_sql` module that defines its plans' expected results in DuckDB SQL.
"""

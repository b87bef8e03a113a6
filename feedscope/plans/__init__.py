"""End-to-end jobs. Each reads tables from a data directory, applies operators and returns its main result.

A job takes `(spark, data_dir)` and keyword options. Jobs that write output take an `output_dir`, where
they write tables under fixed names; it defaults to a new directory in shared storage. Each module has a
companion `<module>_sql` with equivalent DuckDB queries, and the tests compare the results of the two.
"""

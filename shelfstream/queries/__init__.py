"""Named queries over a warehouse directory (see `sources.tables`).

Each takes `(spark, folder)` and returns a DataFrame. A query only passes whole tables to an operator
or a job; any job output goes to a fresh scratch directory. Where the result can be expressed in SQL,
`sql/<name>.sql` provides a DuckDB reference implementation, and the tests compare the two.
"""

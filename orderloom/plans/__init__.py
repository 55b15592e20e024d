"""Named queries: functions that take a session and an input folder and return a DataFrame.

Each query connects operators and jobs to a `DataFolder`. Queries that depend on a reporting period
take `period`, and those that write tables take `output`. Monetary amounts are computed as decimals
and returned as doubles. Where an exact result can be specified, the `<NAME>_SQL` constant next to
the function holds a reference implementation in plain DuckDB SQL, and the tests compare the two.
"""

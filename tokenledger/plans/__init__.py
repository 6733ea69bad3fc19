"""Predefined queries over a directory of input tables.

Each query takes a Spark session and the data directory, and returns a DataFrame. Some also take
`settings`. Queries that write tables take a target `warehouse`; if it is omitted, they use a new
sandbox database in the cluster's shared directory.

Each module NAME has a companion `NAME_sql` with equivalent DuckDB SQL, defined as constants
named after the queries. The tests compare the results of the two implementations.
"""

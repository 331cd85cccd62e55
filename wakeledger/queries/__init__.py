"""Named queries: each takes a SparkSession and the input table folder and returns a DataFrame.

Queries that write data use a temporary warehouse and return the rows as stored. To persist the
outputs, run the underlying job with your own warehouse.

Where a result can be specified exactly, a ``.sql`` file of the same name next to the query
provides a reference definition in plain DuckDB SQL. See `wakeledger.queries.definitions`.
"""

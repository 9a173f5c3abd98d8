"""Ready-made jobs: each reads the tables it needs from a folder of Parquet tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs that write
(consume, relay, publish, compact, streams) keep their state under the session's
checkpoint folder and return what they wrote, read back.

Next to most jobs sits a DuckDB statement (``*_SQL``) computing the same answer from
the tables by a different route; the tests compare the two."""

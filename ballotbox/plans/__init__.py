"""Named queries: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Batch queries compose operators over the tables; job queries run the job
(writing its tables and topics into a fresh folder under the session's
checkpoint root) and return what the job wrote.
"""

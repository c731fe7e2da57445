"""Named end-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that
store reports also take ``out_dir``; without it they write under a fresh folder of
the session's checkpoint root. Beside each job sits SQL stating the same result
over the same tables, used by the tests as an independent check.
"""

"""Jobs: one function per query, each taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(acquirors, patents, registry, review_verdicts, legal_forms).  Jobs that must
leave files behind write them under a new folder of the shared root named by
``spark.checkpoint.dir``.
"""

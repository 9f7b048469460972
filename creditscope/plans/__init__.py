"""The bank-marketing jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding the extracts as ``bank_marketing.parquet``
(first extract), ``bank_marketing_v2.parquet`` and ``bank_marketing_v3.parquet``.
Jobs that write tables put them under the session's shared folder
(``spark.checkpoint.dir``) unless an output folder is passed.
"""

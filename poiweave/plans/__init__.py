"""Jobs over a folder of landed tables.

Each job function takes ``(spark, root)`` where ``root`` is the folder
holding the landed ``<table>.parquet`` inputs, composes the operators and
returns a DataFrame.  Jobs that publish write under ``out_dir``, which
defaults to a folder below the session's shared checkpoint folder.
"""

"""Ready-to-run queries and jobs over a folder of monitoring tables.

Every function here takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and
returns a DataFrame; jobs also write their tables under the session's shared checkpoint folder.
"""

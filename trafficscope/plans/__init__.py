"""Ready-made report jobs: functions of (spark, base_dir) returning a DataFrame.

`base_dir` is a folder holding the traffic tables as Parquet
(`page_traffic.parquet`, `export_files.parquet`, ...).  Each job reads only
what it needs; Catalyst prunes the columns at the scan.
"""

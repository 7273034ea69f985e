"""Jobs: each reads a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the project's
Parquet tables, builds its plan lazily and returns it; writers in
``stallwise.plans.outputs`` run the jobs that must also persist results.
"""

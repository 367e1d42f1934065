"""End-to-end jobs over a data folder, each a function of ``(spark, data_dir)``.

Jobs that write take ``store``, the output folder. A streaming job rerun with the same ``store``
resumes where it stopped; without one, it starts from scratch in the shared folder.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries for cross-checking results.
"""

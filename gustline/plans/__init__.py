"""Batch jobs that read input tables, apply operators, write results and return a DataFrame.

Every job is called as `job(spark, data_dir, out_dir=None, settings=DEFAULTS)`. `data_dir` holds the
input tables and is read-only. Tables and reports are written to `out_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. Jobs that only return a result omit `out_dir`.

Each module has a companion `<module>_sql.py` with equivalent DuckDB queries, whose results the
tests compare with the job output.
"""

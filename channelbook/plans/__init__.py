"""End-to-end jobs that read an input folder and produce a result.

Every public function in the job modules takes ``(spark, input_dir)`` and returns a DataFrame. Jobs
that write data also take an ``output`` folder, which defaults to a temporary directory that lasts
for the lifetime of the application. The ``*_sql`` modules define the same results in plain DuckDB
SQL, as independent reference implementations for tests.
"""

"""Jobs: each takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame.

Modules group jobs by subject.  Where a job's result can be stated in plain
SQL, the module also carries that SQL as a constant named after the job; the
tests run it in DuckDB over the same Parquet files and compare.
"""

"""Ready-made jobs over the shop tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Where a job's result can be stated in
plain SQL, the statement sits beside it as a module constant (DuckDB
dialect, over views named after the tables); the tests run both and compare.
"""

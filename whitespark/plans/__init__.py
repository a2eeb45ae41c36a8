"""End-to-end jobs: each reads a data folder and returns one result DataFrame.

A job function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per input table, and composes the operators into one
lazy plan.  Nothing is computed until the caller acts on the result.
"""

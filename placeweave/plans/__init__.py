"""Jobs: the two-stage ETL and the reports built on its tables.

Every public job function takes ``(spark, raw_dir)`` plus keyword options and
returns a DataFrame; jobs that publish tables write them first and return the
written rows read back.
"""

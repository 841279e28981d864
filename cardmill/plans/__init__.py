"""Spark jobs. Each takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.

Other arguments are optional. Jobs that write output take ``out_dir``, defaulting to a new directory in shared storage.
"""

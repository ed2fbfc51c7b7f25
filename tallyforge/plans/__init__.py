"""Spark jobs, organised into one package per business domain.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that publish tables also take a
`warehouse_dir`, which defaults to a new directory under the cluster's shared directory.
"""

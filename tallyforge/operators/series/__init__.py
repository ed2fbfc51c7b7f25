"""Operators for processing many time series in parallel.

A series DataFrame has key columns, a `period` date and a `value`, with one row per key and period. Raw rows
are first aggregated to weeks or months, so the length of each series is bounded by the date range regardless
of data volume, and Spark distributes the series across tasks.
"""

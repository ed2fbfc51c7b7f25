"""Operator tests on small datasets, mostly checked against brute-force implementations."""

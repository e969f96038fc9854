"""Batch jobs.

Each module contains DataFrame transformations and the jobs that run them on a directory of input
tables. The matching ``*_sql`` module is a DuckDB SQL reference implementation used by the tests.
"""

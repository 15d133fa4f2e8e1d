"""Batch jobs for the study.

A job is a function that takes ``(spark, data_dir)`` and returns its result table. Jobs that also write
output files take ``out_dir``. Each ``*_sql`` module reimplements the corresponding job module in DuckDB SQL
as an independent check.
"""

"""Batch jobs, grouped by subject.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data also take
an ``output_dir``; without one they write to a temporary directory that lasts as long as the application.
"""

"""Runnable jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

Jobs that write output also take a ``target`` folder. If it is omitted, they write to a temporary
folder that lasts until the application ends.
"""

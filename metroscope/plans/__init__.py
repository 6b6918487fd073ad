"""Jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every job has two layers: a ``*_from`` function that transforms DataFrames
(usable on any source), and a function taking ``(spark, data_dir)`` that
reads the tables it needs with their declared schemas.
"""

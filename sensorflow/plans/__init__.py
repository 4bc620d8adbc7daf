"""Jobs over a telemetry folder: each reads the stored tables and returns or writes results.

Every job named ``<job>(spark, tables)`` takes the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame.
"""

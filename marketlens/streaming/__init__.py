"""Structured Streaming jobs over order and review exports arriving as Parquet files.

Every job keeps its progress in a checkpoint folder and writes each micro-batch to a folder
named by the batch id, replacing it if the batch is replayed after a failure; so a restart
neither loses nor repeats rows.
"""

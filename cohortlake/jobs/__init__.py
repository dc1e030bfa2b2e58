"""Runnable jobs: each function takes a SparkSession and the folder holding the landed tables.

``data_dir`` holds ``raw_encounters.parquet``, ``landing_files.parquet``,
``ids_mapping.parquet`` and ``encounter_dates.parquet``; each job reads what it needs and returns a DataFrame.
"""

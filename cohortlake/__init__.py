"""Cohort outcome analytics on Spark: landed encounter lines to bronze, silver and gold tables.

The package turns raw hospital encounter exports into 30-day readmission
metrics. Every transformation is a DataFrame plan of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and pre-aggregates before each shuffle.
"""

__version__ = "0.1.0"

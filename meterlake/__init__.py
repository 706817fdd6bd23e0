"""meterlake: a Spark batch and streaming pipeline for taxi-trip records.

Raw trip files with drifting layouts are conformed, cleaned and written as
Parquet partitioned by pickup year and month; staging, daily, hourly and
monthly marts are built over them, checked by data tests, served to reports
and exported as CSV or typed serving tables.
"""

__version__ = "0.1.0"

"""Every stage of the lake, derived lazily from one folder of input tables.

``TripLake`` is the glue between the stored inputs and the operators: it
discovers the raw files, fixes the run's year window, conforms the drifting
layouts, classifies rows and builds the processed trips, staging and marts.
Each attribute is a lazy DataFrame built once per object and nothing is
cached, so every query runs straight from the Parquet inputs and Catalyst
prunes columns and pushes filters for that query alone.  Two things run
eagerly: one small job over the file listing (the year window and the file
names, which then travel to the scans as a pushed filter), and the grouped
rows behind ``marts_single_scan``, written once with a reliable checkpoint.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import cleaning, marts
from meterlake.session import reliable_checkpoint
from meterlake.sources import discovery, evolving, tables

DEFAULT_AS_OF_YEAR = 2024
RAW_FOLDER = "incoming"
# Where a trip was read: its stored file and the row's number in it.
ROW_ID = ("_stored_file", "_stored_row")


class TripLake:
    """Lazy stages of one cleaning run over the tables stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, as_of_year: int = DEFAULT_AS_OF_YEAR):
        self.spark = spark
        self.folder = folder
        self.as_of_year = as_of_year

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("raw_files")

    @cached_property
    def discovered(self) -> DataFrame:
        return discovery.discover_files(self.listing, RAW_FOLDER)

    @cached_property
    def _summary(self) -> tuple[list[str] | None, int, tuple[int, int]]:
        return discovery.discovered_names(self.discovered, self.as_of_year)

    @property
    def file_names(self) -> list[str] | None:
        """Names of the discovered files when there are few enough to list."""
        return self._summary[0]

    @property
    def file_count(self) -> int:
        """Number of discovered files (bounds the broadcast of the file list)."""
        return self._summary[1]

    @property
    def window(self) -> tuple[int, int]:
        return self._summary[2]

    @cached_property
    def conformed_all(self) -> DataFrame:
        """Every raw trip row of every layout, conformed (no file restriction)."""
        return evolving.scan_evolving(tables.trip_layouts(self.spark, self.folder))

    @cached_property
    def rows_read(self) -> DataFrame:
        """Conformed rows of the discovered files: what a cleaning run reads."""
        return evolving.restrict_to_files(
            self.conformed_all, self.discovered, file_count=self.file_count, names=self.file_names
        )

    @cached_property
    def classified(self) -> DataFrame:
        return cleaning.classify(self.rows_read, self.window)

    @cached_property
    def processed(self) -> DataFrame:
        return cleaning.clean(self.rows_read, self.window)

    @cached_property
    def processed_with_ids(self) -> DataFrame:
        """The processed trips with ROW_ID, which tells exact repeats apart."""
        place = dict(zip(ROW_ID, (F.col("_metadata.file_name"), F.col("_metadata.row_index"))))
        rows = evolving.scan_evolving([df.withColumns(place) for df in tables.trip_layouts(self.spark, self.folder)])
        read = evolving.restrict_to_files(rows, self.discovered, file_count=self.file_count, names=self.file_names)
        return cleaning.clean(read, self.window)

    @cached_property
    def staged(self) -> DataFrame:
        return cleaning.stage_trips(self.processed)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.daily_trip_summary(self.staged)

    @cached_property
    def hourly(self) -> DataFrame:
        return marts.hourly_trip_patterns(self.staged)

    @cached_property
    def monthly(self) -> DataFrame:
        return marts.monthly_summary(self.staged)

    @cached_property
    def marts_single_scan(self) -> dict[str, DataFrame]:
        """All three marts from one scan of staging, the grouped rows checkpointed once.

        For queries that need every mart: the trips are read once instead of
        three times, and the marts are cut from a few thousand grouped rows.
        """
        return marts.marts_from_cells(reliable_checkpoint(marts.hour_cells(self.staged)))

"""Queries over a folder of lake input tables, each a function of (spark, folder).

Every function reads the tables stored in ``folder`` and returns a lazy
DataFrame; the caller decides when to run it.  Queries that stand for a job
run the job's writes into a fresh folder under the session's checkpoint root
and return what the job produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.config import DAILY_SERVING
from meterlake.operators import audit, cleaning, fleet, forecast, money, privacy, profiles, quality, reports, routes, sketches, zones
from meterlake.plans import jobs
from meterlake.plans.lake import ROW_ID, TripLake
from meterlake.session import scratch_dir
from meterlake.sinks import serving
from meterlake.sources import discovery, evolving, inventory, lake_files, tables


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files a cleaning run reads (direct children of the raw folder ending in .parquet).

    Fails when no file qualifies.
    """
    lake = TripLake(spark, folder)
    if lake.file_count == 0:
        raise discovery.NoInputFiles("no raw .parquet files were discovered")
    return lake.discovered


def year_window(spark: SparkSession, folder: str) -> DataFrame:
    """The run's accepted pickup years (lo, hi) for the default run year."""
    lake = TripLake(spark, folder)
    return discovery.year_window(lake.discovered, lake.as_of_year)


def scan_evolving_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All raw trips of every layout as one conformed table."""
    return TripLake(spark, folder).conformed_all


def filter_required(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the discovered files with pickup, dropoff and a positive distance."""
    return cleaning.filter_required(TripLake(spark, folder).rows_read)


def derive_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the discovered files with their whole-second duration in minutes."""
    return cleaning.derive_duration(TripLake(spark, folder).rows_read)


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing the required and the quality rules (before the year window)."""
    lake = TripLake(spark, folder)
    timed = cleaning.derive_duration(cleaning.filter_required(lake.rows_read))
    return cleaning.filter_quality(timed)


def filter_year_window(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing every rule, the year window included."""
    lake = TripLake(spark, folder)
    return cleaning.filter_year_window(filter_quality(spark, folder), *lake.window)


def derive_speed_and_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The processed trips: kept rows with speed, year and month appended."""
    return TripLake(spark, folder).processed


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The staging view over the processed trips."""
    return TripLake(spark, folder).staged


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mart: trips, exact rounded means, fast and long trip counts and extremes per pickup date."""
    return TripLake(spark, folder).daily


def hourly_trip_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mart: trips and rounded means per pickup hour and weekday (Sunday 0), labelled weekday or weekend."""
    return TripLake(spark, folder).hourly


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mart: trips, rounded means, total miles and total hours per year and month."""
    return TripLake(spark, folder).monthly


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw column name of both layouts is normalized, with collisions flagged."""
    lake = TripLake(spark, folder)
    columns = {name: lake.table(name).columns for name in ("trip_records", "trip_records_legacy")}
    return evolving.column_name_report(spark, columns)


# --- cleaning run summaries and audits ---------------------------------------


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of a cleaning run: files, rows after each stage, loss."""
    return cleaning.cleaning_funnel(TripLake(spark, folder).classified)


def rejected_trips_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job with its quarantine and read back the rows it dropped, with their reason."""
    lake = TripLake(spark, folder)
    root = scratch_dir(spark, "cleaning")
    jobs.clean_trips_job(
        spark, lake.listing, tables.trip_layouts(spark, folder), f"{root}/processed", lake.as_of_year,
        quarantine_output=f"{root}/quarantine",
    )
    # With no rejected row there is no file to take the columns from.
    return spark.read.schema(cleaning.quarantine(lake.classified).schema).parquet(f"{root}/quarantine")


def rejection_reasons_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the cleaning job drops, counted per source file and first failing rule."""
    return audit.rejection_reasons_by_file(cleaning.quarantine(TripLake(spark, folder).classified))


def rejection_reasons_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows rejected per rule, per pickup month: data quality over time."""
    return audit.rejection_reasons_by_month(TripLake(spark, folder).classified)


def late_arriving_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips delivered in a file named for a later month than their pickup, with months late."""
    return audit.late_arriving_trips(TripLake(spark, folder).rows_read)


def duplicate_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: rows, distinct rows and exact extra copies."""
    return audit.duplicate_trip_report(TripLake(spark, folder).rows_read)


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw passenger counts (null included) with rows and whether cleaning accepts them."""
    return audit.passenger_count_distribution(TripLake(spark, folder).rows_read)


def file_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per discovered file: rows read, rows kept and the pickup time range."""
    lake = TripLake(spark, folder)
    return audit.file_volume_profile(lake.discovered, lake.classified)


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Processed trips with exact repeated rows reduced to one copy."""
    return audit.dedupe_trips(TripLake(spark, folder).processed)


# --- dashboard reports --------------------------------------------------------


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline: trips, rounded mean distance and duration, first and last pickup."""
    return reports.key_metrics(TripLake(spark, folder).staged)


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years present in the monthly mart, ascending."""
    return reports.available_years(TripLake(spark, folder).monthly)


def hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup hour with unweighted means of the hourly mart's rounded means."""
    return reports.hour_profile(TripLake(spark, folder).hourly)


def day_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip totals per weekday/weekend type and pickup hour."""
    return reports.day_type_profile(TripLake(spark, folder).hourly)


def yearly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: trips, whole total miles and unweighted means of the monthly rows."""
    return reports.yearly_comparison(TripLake(spark, folder).monthly)


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly chart series with the first day of each month as a date."""
    return reports.monthly_series(TripLake(spark, folder).monthly)


def daily_for_year(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Daily rows of one year; by default the latest year with trips."""
    return reports.daily_for_year(TripLake(spark, folder).daily, year)


def monthly_explorer(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly mart relabelled for display, newest first."""
    return reports.monthly_explorer(TripLake(spark, folder).monthly)


def busiest_day_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's busiest pickup date(s), ties included."""
    return reports.busiest_day_per_month(TripLake(spark, folder).daily)


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips against the calendar month just before."""
    return reports.month_over_month_growth(TripLake(spark, folder).monthly)


def rolling_7day_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup date: trips that day and over the seven days ending that day."""
    return reports.rolling_7day_trips(TripLake(spark, folder).processed)


# --- data tests -----------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Error-level test: nulls in each required staging column."""
    return quality.check_not_null(TripLake(spark, folder).staged)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Warning-level test: staging values outside their allowed ranges."""
    return quality.check_range(TripLake(spark, folder).staged)


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    """Warning-level test: passenger counts that are not whole numbers 1 to 8, with rows."""
    return quality.check_values(TripLake(spark, folder).staged)


def speed_outlier_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips faster than 100 mph."""
    return quality.speed_outlier_trips(TripLake(spark, folder).staged)


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The nine staging tests in one pass; an error-level failure fails the query."""
    report = quality.run_checks(TripLake(spark, folder).staged)
    rows = report.collect()
    quality.enforce(rows)
    return spark.createDataFrame(rows, report.schema)


def _marts(lake: TripLake) -> dict[str, DataFrame]:
    return lake.marts_single_scan


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Serving-key check of the three marts: duplicate and null keys."""
    return quality.check_primary_key(_marts(TripLake(spark, folder)))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per mart with its row count."""
    return quality.table_row_counts(_marts(TripLake(spark, folder)))


def trip_totals_agree(spark: SparkSession, folder: str) -> DataFrame:
    """Trip totals of the funnel, staging, the three marts and the headline, reconciled."""
    lake = TripLake(spark, folder)
    return quality.trip_totals_agree(
        cleaning.cleaning_funnel(lake.classified), lake.staged, _marts(lake), reports.key_metrics(lake.staged)
    )


# --- zones, money and sketches ------------------------------------------------


def trips_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, rounded mean distance and revenue per pickup zone, with zone names."""
    lake = TripLake(spark, folder)
    return zones.trips_by_pickup_zone(lake.processed, lake.table("zone_lookup"))


def unknown_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids used by trips but missing from the zone table, as pickup and as dropoff."""
    lake = TripLake(spark, folder)
    return zones.unknown_zone_trips(lake.processed, lake.table("zone_lookup"))


def borough_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pickups and passengers per borough ('Unknown' for unknown zones)."""
    lake = TripLake(spark, folder)
    return zones.borough_daily_demand(lake.processed, lake.table("zone_lookup"))


def zone_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone and hour of day, with the hour's share of the zone's trips."""
    return zones.zone_hourly_load(TripLake(spark, folder).processed)


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix: trips, rounded mean duration and fare per zone pair."""
    return zones.zone_pair_flows(TripLake(spark, folder).processed)


def top_zone_pairs_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest zone pairs of each month."""
    return zones.top_zone_pairs_per_month(TripLake(spark, folder).processed)


def airport_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of pickups at airport zones."""
    lake = TripLake(spark, folder)
    return zones.airport_trip_share(lake.processed, lake.table("zone_lookup"))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk importance of zones in the trip-flow graph."""
    return zones.zone_flow_rank(TripLake(spark, folder).processed)


def revenue_by_payment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly money totals per payment type, rounded to cents."""
    return money.revenue_by_payment_month(TripLake(spark, folder).processed)


def tip_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Card trips per pickup hour: share tipped and mean tip as a fraction of fare."""
    return money.tip_rate_by_hour(TripLake(spark, folder).processed)


def fare_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Processed trips whose total differs from the sum of its charges by more than a cent."""
    return money.fare_reconciliation(TripLake(spark, folder).processed)


def vendor_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's trips and share of its month."""
    return money.vendor_monthly_share(TripLake(spark, folder).processed)


def fare_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fare from distance and duration, with r2."""
    return money.fare_regression_model(TripLake(spark, folder).processed)


def duration_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of duration per pickup date."""
    return sketches.duration_percentiles_daily(TripLake(spark, folder).processed)


def approx_duration_quantiles_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of duration per month."""
    return sketches.approx_duration_quantiles_monthly(TripLake(spark, folder).processed)


def approx_distinct_zone_pairs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and an estimated number of distinct zone pairs per pickup date."""
    return sketches.approx_distinct_zone_pairs_daily(TripLake(spark, folder).processed)


def approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones above 1% of their month's trips, found in one pass."""
    return sketches.approx_top_pickup_zones(TripLake(spark, folder).processed)


def approx_trip_sample_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips and mean fare estimated from a 1% Bernoulli sample."""
    return sketches.approx_trip_sample_stats(TripLake(spark, folder).processed_with_ids, row_id=ROW_ID)


def sample_trips(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the processed trips."""
    return sketches.sample_trips(TripLake(spark, folder).processed_with_ids, fraction, seed, ROW_ID)


# --- serving and lake listings ------------------------------------------------


def conform_serving(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart coerced to its serving types (overflow fails)."""
    return serving.conform_serving(TripLake(spark, folder).daily, DAILY_SERVING)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered source files whose base name is not yet in the lake."""
    lake = TripLake(spark, folder)
    return inventory.pending_files(lake.discovered, inventory.landed_names(lake.table("landed_files")))


def lake_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every object of the lake listing with its size in MiB and modification time."""
    return inventory.lake_inventory(TripLake(spark, folder).table("landed_files"))


def lake_inventory_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Object count and total size in MiB of the lake listing."""
    return inventory.lake_inventory_totals(TripLake(spark, folder).table("landed_files"))


# --- jobs: each writes into a fresh folder under the session's checkpoint root ----


def _run_clean_job(spark: SparkSession, folder: str) -> tuple[TripLake, str]:
    lake = TripLake(spark, folder)
    out = scratch_dir(spark, "processed")
    jobs.clean_trips_job(spark, lake.listing, tables.trip_layouts(spark, folder), out, lake.as_of_year)
    return lake, out


def clean_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled cleaning job and return the processed trips it wrote."""
    _, out = _run_clean_job(spark, folder)
    return lake_files.scan_partitioned(spark, out)


def scan_partitioned_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The processed folder read back, year and month taken from its directory names."""
    _, out = _run_clean_job(spark, folder)
    return lake_files.scan_partitioned(spark, out)


def verify_processed_output(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and Parquet data files of the processed folder; fails when there is no file."""
    _, out = _run_clean_job(spark, folder)
    return lake_files.verify_output(spark, out)


def clean_trips_local_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the local cleaning job over the current-layout trips and return what it wrote."""
    out = scratch_dir(spark, "processed-local")
    jobs.clean_trips_local_job(spark, tables.read_table(spark, folder, "trip_records"), out)
    return lake_files.scan_partitioned(spark, out)


def build_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, then build staging, the data tests and the three marts; mart row counts."""
    _, out = _run_clean_job(spark, folder)
    report = jobs.build_marts_job(spark, out, scratch_dir(spark, "marts"))
    return report.row_counts


def export_marts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three marts as CSV with a header; data lines per export."""
    lake = TripLake(spark, folder)
    return jobs.export_marts_csv(spark, _marts(lake), scratch_dir(spark, "exports"))


def load_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily mart as CSV and load it back by position into serving types."""
    lake = TripLake(spark, folder)
    root = scratch_dir(spark, "exports")
    jobs.export_marts_csv(spark, {"daily_trip_summary": lake.daily}, root)
    return lake_files.load_csv_typed(spark, f"{root}/daily_trip_summary", DAILY_SERVING)


def publish_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the typed serving tables with the marts; loaded rows per table."""
    lake = TripLake(spark, folder)
    return jobs.publish_serving_tables(spark, _marts(lake), scratch_dir(spark, "serving"))


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land source files not yet in the lake; succeeded, failed and skipped counts."""
    lake = TripLake(spark, folder)
    return jobs.ingest_new_files(
        spark, lake.listing, lake.table("landed_files"), tables.trip_layouts(spark, folder), scratch_dir(spark, "lake")
    )


def daily_scheduled_run(spark: SparkSession, folder: str) -> DataFrame:
    """Wait for raw files, clean, verify and summarize one daily run."""
    lake = TripLake(spark, folder)
    return jobs.daily_scheduled_run(
        spark,
        lambda: lake.listing,
        lambda: tables.trip_layouts(spark, folder),
        scratch_dir(spark, "processed"),
        lake.as_of_year,
        wait_timeout_s=60.0,
        poll_s=5.0,
        retry_delay_s=5.0,
    )


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: the most trips under way at one moment, and the first such moment."""
    return fleet.peak_trips_under_way(TripLake(spark, folder).processed)


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values and range of every raw column per delivery year."""
    return profiles.profile_raw_columns(TripLake(spark, folder).rows_read)


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pickups per zone forecast for the last four weeks, beside the actual ones."""
    return forecast.zone_demand_forecast(TripLake(spark, folder).processed)


def fastest_zone_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Least travel time between any two zones along observed trips."""
    lake = TripLake(spark, folder)
    return routes.fastest_zone_routes(lake.processed, lake.table("zone_lookup"))


def vehicles_needed_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Free vehicles each zone needs at the start of each date so that every pickup finds one."""
    return fleet.vehicles_needed_by_zone(TripLake(spark, folder).processed)


def near_repeat_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Match resent trips with the lake's and write the new ones; matches per resend."""
    lake = TripLake(spark, folder)
    return jobs.screen_resends(lake.table("trip_resends"), lake.rows_read, scratch_dir(spark, "resends"))


def publish_private_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trip flows of at least ten trips a row, between zones or, where too few, boroughs."""
    lake = TripLake(spark, folder)
    return privacy.publish_private_trips(audit.dedupe_trips(lake.processed), lake.table("zone_lookup"))

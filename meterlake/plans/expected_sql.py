"""Reference SQL (DuckDB dialect) stating what the lake queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``trip_records``, ``trip_records_legacy``,
``raw_files``, ``landed_files``, ``zone_lookup``), for a run with
``as_of_year`` 2024.  The tests run them in DuckDB and compare the results
with the Spark queries of :mod:`meterlake.plans.lake_queries`.

Means and totals are rounded exactly: sums of values cast to DECIMAL(20, 6)
and an integer division for the half-away-from-zero step, which is what
:func:`meterlake.functions.mean_half_away` and ``sum_half_away`` do in Spark.
"""

from __future__ import annotations


def mean2(expr: str, places: int = 2) -> str:
    """Exact mean of ``expr`` rounded half away from zero (decimal sum, integer division)."""
    return ratio_sql(f"SUM(({expr})::DECIMAL(20, 6))", f"COUNT({expr})", places)


def mean_minutes2(expr: str) -> str:
    """Exact mean of a duration in minutes, from whole seconds."""
    return ratio_sql(f"SUM(CAST(ROUND({expr} * 60) AS HUGEINT))", f"(60 * COUNT({expr}))")


def mean_speed2(expr: str) -> str:
    """Mean of speeds rounded half away from zero: summed with 15 decimals, ties found with 9."""
    return ratio_sql(f"ROUND(SUM(({expr})::DECIMAL(22, 15)), 9)", f"COUNT({expr})", scale=9)


def ratio_sql(total: str, count: str, places: int = 2, scale: int = 6) -> str:
    """``total / count`` rounded half away from zero, exactly; ``total`` a decimal of at most ``scale``."""
    k, unit = 10**places, 10**scale
    return (
        f"(CASE WHEN ({count}) > 0 THEN sign({total}) * ((CAST(abs({total}) * {unit} AS HUGEINT) * {2 * k}"
        f" + ({count}) * {unit}) // (2 * ({count}) * {unit})) / {k} END)"
    )


def sum2(expr: str, places: int = 2) -> str:
    """Exact sum of ``expr`` rounded half away from zero, as a double."""
    return f"CAST(ROUND(SUM(({expr})::DECIMAL(20, 6)), {places}) AS DOUBLE)"


# Conformed raw rows of both layouts, the discovered files, the year window,
# the classified rows and the processed trips, as one chain of CTEs.
PROCESSED_TRIPS_CTE = f"""
WITH discovered AS (
    SELECT file_path, file_name, size_bytes, modified_at
    FROM raw_files
    WHERE file_path = 'incoming/' || file_name
      AND suffix(file_name, '.parquet')
),
named_years AS (
    SELECT TRY_CAST(split_part(regexp_extract(file_name, '[^_]*$'), '-', 1) AS INTEGER) AS y
    FROM discovered
),
win AS (
    SELECT CAST(COALESCE(MIN(y), 2020) AS INTEGER) AS lo,
           CAST(GREATEST(COALESCE(MAX(y), 2024), 2024) AS INTEGER) AS hi
    FROM named_years
),
conformed AS (
    SELECT CAST(VendorID AS BIGINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(RatecodeID AS DOUBLE) AS ratecodeid, store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS pulocationid, CAST(DOLocationID AS BIGINT) AS dolocationid,
           CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           CAST(NULL AS INTEGER) AS trip_type, source_file
    FROM trip_records
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), CAST(trip_distance AS DOUBLE),
           CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
           CAST(payment_type AS BIGINT), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           CAST(trip_type AS INTEGER), source_file
    FROM trip_records_legacy
),
rows_read AS (
    SELECT * FROM conformed WHERE source_file IN (SELECT file_name FROM discovered)
),
timed AS (
    SELECT *,
           (epoch(date_trunc('second', tpep_dropoff_datetime))
            - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
    FROM rows_read
),
classified AS (
    SELECT timed.*,
        CASE
            WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
                THEN 'missing_field'
            WHEN NOT (trip_distance > 0) THEN 'nonpositive_distance'
            WHEN trip_duration_minutes IS NULL OR NOT (trip_duration_minutes > 0 AND trip_duration_minutes < 1440)
                THEN 'bad_duration'
            WHEN NOT (trip_distance < 100) THEN 'distance_too_large'
            WHEN passenger_count IS NULL OR NOT (passenger_count > 0 AND passenger_count <= 8)
                THEN 'bad_passengers'
            WHEN NOT (year(tpep_pickup_datetime) BETWEEN win.lo AND win.hi) THEN 'year_outside_window'
        END AS reason
    FROM timed CROSS JOIN win
),
processed AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
           store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           trip_type, source_file, trip_duration_minutes,
           CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0) ELSE 0 END
               AS avg_speed_mph,
           CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
    FROM classified
    WHERE reason IS NULL
),
staged AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           trip_duration_minutes, avg_speed_mph, year, month
    FROM processed
    WHERE trip_duration_minutes > 0 AND trip_distance > 0
),
daily AS (
    SELECT CAST(date_trunc('day', tpep_pickup_datetime) AS DATE) AS trip_date,
           CAST(COUNT(*) AS BIGINT) AS total_trips,
           {mean2("trip_distance")} AS avg_distance,
           {mean_minutes2("trip_duration_minutes")} AS avg_duration_minutes,
           {mean2("passenger_count")} AS avg_passengers,
           {mean_speed2("avg_speed_mph")} AS avg_speed,
           CAST(COUNT(*) FILTER (WHERE avg_speed_mph > 30) AS BIGINT) AS high_speed_trips,
           CAST(COUNT(*) FILTER (WHERE trip_distance > 10) AS BIGINT) AS long_distance_trips,
           MIN(trip_distance) AS min_distance,
           MAX(trip_distance) AS max_distance,
           MIN(trip_duration_minutes) AS min_duration,
           MAX(trip_duration_minutes) AS max_duration
    FROM staged
    GROUP BY 1
),
hourly AS (
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
           CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           CAST(COUNT(*) AS BIGINT) AS trip_count,
           {mean2("trip_distance")} AS avg_distance,
           {mean_minutes2("trip_duration_minutes")} AS avg_duration_minutes,
           {mean2("passenger_count")} AS avg_passengers
    FROM staged
    GROUP BY 1, 2, 3
),
monthly AS (
    SELECT year, month,
           CAST(COUNT(*) AS BIGINT) AS total_trips,
           {mean2("trip_distance")} AS avg_distance,
           {mean_minutes2("trip_duration_minutes")} AS avg_duration_minutes,
           {mean2("passenger_count")} AS avg_passengers,
           {mean_speed2("avg_speed_mph")} AS avg_speed_mph,
           {sum2("trip_distance")} AS total_miles_traveled,
           {ratio_sql("SUM(CAST(ROUND(trip_duration_minutes * 60) AS HUGEINT))", "3600::HUGEINT")} AS total_hours
    FROM staged
    GROUP BY 1, 2
)
"""

CONFORMED_COLUMNS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    "store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, trip_type, source_file"
)


def _q(body: str) -> str:
    return PROCESSED_TRIPS_CTE + body


DISCOVER_FILES_SQL = _q("SELECT file_path, file_name, size_bytes, modified_at FROM discovered")

YEAR_WINDOW_SQL = _q("SELECT lo, hi FROM win")

SCAN_EVOLVING_TRIPS_SQL = _q(f"SELECT {CONFORMED_COLUMNS} FROM conformed")

FILTER_REQUIRED_SQL = _q(
    f"SELECT {CONFORMED_COLUMNS} FROM rows_read "
    "WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND trip_distance IS NOT NULL AND trip_distance > 0"
)

DERIVE_DURATION_SQL = _q(f"SELECT {CONFORMED_COLUMNS}, trip_duration_minutes FROM timed")

FILTER_QUALITY_SQL = _q(
    f"SELECT {CONFORMED_COLUMNS}, trip_duration_minutes FROM classified "
    "WHERE reason IS NULL OR reason = 'year_outside_window'"
)

FILTER_YEAR_WINDOW_SQL = _q(f"SELECT {CONFORMED_COLUMNS}, trip_duration_minutes FROM classified WHERE reason IS NULL")

PROCESSED_TRIPS_SQL = _q("SELECT * FROM processed")

STAGE_TRIPS_SQL = _q("SELECT * FROM staged")

DAILY_TRIP_SUMMARY_SQL = _q("SELECT * FROM daily ORDER BY trip_date DESC")

HOURLY_TRIP_PATTERNS_SQL = _q("SELECT * FROM hourly ORDER BY pickup_hour, day_of_week")

MONTHLY_SUMMARY_SQL = _q("SELECT * FROM monthly ORDER BY year, month")

CLEANING_FUNNEL_SQL = _q(
    f"""
SELECT CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files_processed,
       CAST(COUNT(*) AS BIGINT) AS initial_rows,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL OR reason NOT IN ('missing_field', 'nonpositive_distance')) AS BIGINT)
           AS after_required,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS after_quality,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS written,
       CAST(COUNT(*) FILTER (WHERE reason IN ('missing_field', 'nonpositive_distance')) AS BIGINT) AS removed_required,
       CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL AND reason NOT IN ('missing_field', 'nonpositive_distance'))
           AS BIGINT) AS removed_quality,
       {ratio_sql("CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) * 100 AS DECIMAL(24, 0))", "COUNT(*)")} AS loss_pct
FROM classified
"""
)

REJECTED_TRIPS_QUARANTINE_SQL = _q(f"SELECT {CONFORMED_COLUMNS}, reason FROM classified WHERE reason IS NOT NULL")

REJECTION_REASONS_BY_FILE_SQL = _q(
    "SELECT source_file, reason, CAST(COUNT(*) AS BIGINT) AS rejected_rows FROM classified "
    "WHERE reason IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"
)

REJECTION_REASONS_BY_MONTH_SQL = _q(
    """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(COUNT(*) FILTER (WHERE reason = 'missing_field') AS BIGINT) AS missing_field,
       CAST(COUNT(*) FILTER (WHERE reason = 'nonpositive_distance') AS BIGINT) AS nonpositive_distance,
       CAST(COUNT(*) FILTER (WHERE reason = 'bad_duration') AS BIGINT) AS bad_duration,
       CAST(COUNT(*) FILTER (WHERE reason = 'distance_too_large') AS BIGINT) AS distance_too_large,
       CAST(COUNT(*) FILTER (WHERE reason = 'bad_passengers') AS BIGINT) AS bad_passengers,
       CAST(COUNT(*) FILTER (WHERE reason = 'year_outside_window') AS BIGINT) AS year_outside_window
FROM classified GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
)

LATE_ARRIVING_TRIPS_SQL = _q(
    """
, labelled AS (
    SELECT source_file, tpep_pickup_datetime,
           TRY_CAST(regexp_extract(regexp_extract(source_file, '[^_]*$'), '^([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS fy,
           TRY_CAST(regexp_extract(regexp_extract(source_file, '[^_]*$'), '^([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS fm
    FROM rows_read
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT source_file, tpep_pickup_datetime, fy AS file_year, fm AS file_month,
       CAST((fy * 12 + fm) - (year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) AS INTEGER) AS months_late
FROM labelled
WHERE fy IS NOT NULL AND year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) < fy * 12 + fm
"""
)

DUPLICATE_TRIP_REPORT_SQL = _q(
    f"""
, per_row AS (SELECT {CONFORMED_COLUMNS}, COUNT(*) AS c FROM rows_read GROUP BY ALL)
SELECT source_file, CAST(SUM(c) AS BIGINT) AS total_rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS extra_copies
FROM per_row GROUP BY source_file ORDER BY source_file
"""
)

PASSENGER_COUNT_DISTRIBUTION_SQL = _q(
    "SELECT passenger_count, CAST(COUNT(*) AS BIGINT) AS rows, "
    "COALESCE(passenger_count IS NOT NULL AND passenger_count > 0 AND passenger_count <= 8, false) AS valid "
    "FROM rows_read GROUP BY passenger_count ORDER BY passenger_count"
)

FILE_VOLUME_PROFILE_SQL = _q(
    """
, r AS (SELECT source_file, COUNT(*) AS n, MIN(tpep_pickup_datetime) AS first_pickup,
               MAX(tpep_pickup_datetime) AS last_pickup FROM rows_read GROUP BY 1),
k AS (SELECT source_file, COUNT(*) AS n FROM processed GROUP BY 1)
SELECT d.file_name, CAST(COALESCE(r.n, 0) AS BIGINT) AS rows_read, CAST(COALESCE(k.n, 0) AS BIGINT) AS rows_kept,
       r.first_pickup, r.last_pickup
FROM (SELECT DISTINCT file_name FROM discovered) d
LEFT JOIN r ON r.source_file = d.file_name
LEFT JOIN k ON k.source_file = d.file_name
ORDER BY d.file_name
"""
)

DEDUPE_TRIPS_SQL = _q("SELECT DISTINCT * FROM processed")

KEY_METRICS_SQL = _q(
    f"SELECT CAST(COUNT(*) AS BIGINT) AS total_trips, {mean2("trip_distance")} AS avg_distance, "
    f"{mean_minutes2("trip_duration_minutes")} AS avg_duration, MIN(tpep_pickup_datetime) AS earliest_trip, "
    "MAX(tpep_pickup_datetime) AS latest_trip FROM staged"
)

AVAILABLE_YEARS_SQL = _q("SELECT DISTINCT year FROM monthly ORDER BY year")

HOUR_PROFILE_SQL = _q(
    f"SELECT pickup_hour, CAST(SUM(trip_count) AS BIGINT) AS total_trips, {mean2("avg_distance")} AS avg_distance, "
    f"{mean2("avg_duration_minutes")} AS avg_duration FROM hourly GROUP BY 1 ORDER BY 1"
)

DAY_TYPE_PROFILE_SQL = _q(
    "SELECT day_type, pickup_hour, CAST(SUM(trip_count) AS BIGINT) AS total_trips FROM hourly GROUP BY 1, 2 ORDER BY 1, 2"
)

YEARLY_COMPARISON_SQL = _q(
    f"SELECT year, CAST(SUM(total_trips) AS BIGINT) AS total_trips, {sum2("total_miles_traveled", 0)} AS total_miles, "
    f"{mean2("avg_distance")} AS avg_distance, {mean2("avg_duration_minutes")} AS avg_duration "
    "FROM monthly GROUP BY 1 ORDER BY 1"
)

MONTHLY_SERIES_SQL = _q(
    "SELECT year, month, total_trips, avg_distance, avg_duration_minutes, avg_speed_mph, total_miles_traveled, "
    "make_date(year, month, 1) AS date FROM monthly ORDER BY year, month"
)

DAILY_FOR_YEAR_SQL = _q(
    "SELECT trip_date, total_trips, avg_distance, avg_duration_minutes, avg_speed, high_speed_trips, "
    "long_distance_trips FROM daily WHERE year(trip_date) = (SELECT MAX(year) FROM monthly) ORDER BY trip_date"
)

MONTHLY_EXPLORER_SQL = _q(
    'SELECT year AS "Year", month AS "Month", total_trips AS "Total Trips", '
    'ROUND(total_miles_traveled, 2) AS "Miles Traveled", ROUND(avg_distance, 2) AS "Avg Distance (mi)", '
    'ROUND(avg_duration_minutes, 2) AS "Avg Duration (min)", ROUND(avg_speed_mph, 2) AS "Avg Speed (mph)" '
    "FROM monthly ORDER BY year DESC, month DESC"
)

BUSIEST_DAY_PER_MONTH_SQL = _q(
    """
, d AS (SELECT CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month, trip_date,
               total_trips, MAX(total_trips) OVER (PARTITION BY year(trip_date), month(trip_date)) AS top FROM daily)
SELECT year, month, trip_date, total_trips FROM d WHERE total_trips = top ORDER BY year, month, trip_date
"""
)

MONTH_OVER_MONTH_GROWTH_SQL = _q(
    """
SELECT m.year, m.month, m.total_trips, p.total_trips AS prev_trips,
       CASE WHEN p.total_trips IS NOT NULL AND p.total_trips <> 0
            THEN CAST(m.total_trips - p.total_trips AS DOUBLE) / CAST(p.total_trips AS DOUBLE) * 100.0 END AS growth_pct
FROM monthly m
LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
ORDER BY m.year, m.month
"""
)

ROLLING_7DAY_TRIPS_SQL = _q(
    """
, d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS trips FROM processed GROUP BY 1)
SELECT a.trip_date, CAST(a.trips AS BIGINT) AS trips,
       CAST((SELECT SUM(b.trips) FROM d b WHERE b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date)
            AS BIGINT) AS trips_7d
FROM d a ORDER BY a.trip_date
"""
)

CHECK_NOT_NULL_SQL = _q(
    """
, c AS (
    SELECT 1 AS o, 'tpep_pickup_datetime' AS column_name, COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS n FROM staged
    UNION ALL SELECT 2, 'tpep_dropoff_datetime', COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM staged
    UNION ALL SELECT 3, 'trip_distance', COUNT(*) FILTER (WHERE trip_distance IS NULL) FROM staged
    UNION ALL SELECT 4, 'trip_duration_minutes', COUNT(*) FILTER (WHERE trip_duration_minutes IS NULL) FROM staged
    UNION ALL SELECT 5, 'passenger_count', COUNT(*) FILTER (WHERE passenger_count IS NULL) FROM staged
)
SELECT column_name, CAST(n AS BIGINT) AS null_rows, CASE WHEN n = 0 THEN 'pass' ELSE 'error' END AS status
FROM c ORDER BY o
"""
)

CHECK_RANGE_SQL = _q(
    """
, c AS (
    SELECT 1 AS o, 'trip_distance' AS column_name, 0.0 AS lo, 100.0 AS hi,
           COUNT(*) FILTER (WHERE trip_distance IS NOT NULL AND NOT (trip_distance BETWEEN 0 AND 100)) AS n FROM staged
    UNION ALL SELECT 2, 'trip_duration_minutes', 0.0, 1440.0,
           COUNT(*) FILTER (WHERE trip_duration_minutes IS NOT NULL AND NOT (trip_duration_minutes BETWEEN 0 AND 1440))
           FROM staged
    UNION ALL SELECT 3, 'avg_speed_mph', 0.0, 100.0,
           COUNT(*) FILTER (WHERE avg_speed_mph IS NOT NULL AND NOT (avg_speed_mph BETWEEN 0 AND 100)) FROM staged
)
SELECT column_name, CAST(lo AS DOUBLE) AS min_value, CAST(hi AS DOUBLE) AS max_value, CAST(n AS BIGINT) AS failing_rows,
       CASE WHEN n = 0 THEN 'pass' ELSE 'warn' END AS status
FROM c ORDER BY o
"""
)

CHECK_VALUES_SQL = _q(
    "SELECT passenger_count, CAST(COUNT(*) AS BIGINT) AS rows FROM staged "
    "WHERE passenger_count IS NOT NULL AND passenger_count NOT IN (1, 2, 3, 4, 5, 6, 7, 8) "
    "GROUP BY 1 ORDER BY 1"
)

SPEED_OUTLIER_TRIPS_SQL = _q(
    "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, trip_duration_minutes, avg_speed_mph "
    "FROM staged WHERE avg_speed_mph > 100"
)

RUN_CHECKS_SQL = _q(
    """
, c AS (
    SELECT 1 AS o, 'not_null' AS check_name, 'tpep_pickup_datetime' AS column_name, 'error' AS severity,
           COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS n FROM staged
    UNION ALL SELECT 2, 'not_null', 'tpep_dropoff_datetime', 'error',
           COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM staged
    UNION ALL SELECT 3, 'not_null', 'trip_distance', 'error', COUNT(*) FILTER (WHERE trip_distance IS NULL) FROM staged
    UNION ALL SELECT 4, 'not_null', 'trip_duration_minutes', 'error',
           COUNT(*) FILTER (WHERE trip_duration_minutes IS NULL) FROM staged
    UNION ALL SELECT 5, 'not_null', 'passenger_count', 'error', COUNT(*) FILTER (WHERE passenger_count IS NULL) FROM staged
    UNION ALL SELECT 6, 'range', 'trip_distance', 'warn',
           COUNT(*) FILTER (WHERE trip_distance IS NOT NULL AND NOT (trip_distance BETWEEN 0 AND 100)) FROM staged
    UNION ALL SELECT 7, 'range', 'trip_duration_minutes', 'warn',
           COUNT(*) FILTER (WHERE trip_duration_minutes IS NOT NULL AND NOT (trip_duration_minutes BETWEEN 0 AND 1440))
           FROM staged
    UNION ALL SELECT 8, 'range', 'avg_speed_mph', 'warn',
           COUNT(*) FILTER (WHERE avg_speed_mph IS NOT NULL AND NOT (avg_speed_mph BETWEEN 0 AND 100)) FROM staged
    UNION ALL SELECT 9, 'accepted_values', 'passenger_count', 'warn',
           COUNT(*) FILTER (WHERE passenger_count IS NOT NULL AND passenger_count NOT IN (1, 2, 3, 4, 5, 6, 7, 8))
           FROM staged
)
SELECT check_name, column_name, severity, CAST(n AS BIGINT) AS failures,
       CASE WHEN n = 0 THEN 'pass' ELSE severity END AS status
FROM c ORDER BY o
"""
)

CHECK_PRIMARY_KEY_SQL = _q(
    """
, d AS (SELECT trip_date, COUNT(*) AS n FROM daily GROUP BY 1),
h AS (SELECT pickup_hour, day_of_week, COUNT(*) AS n FROM hourly GROUP BY 1, 2),
m AS (SELECT year, month, COUNT(*) AS n FROM monthly GROUP BY 1, 2),
r AS (
    SELECT 1 AS o, 'daily_trip_summary' AS table_name,
           COUNT(*) FILTER (WHERE trip_date IS NOT NULL AND n > 1) AS dup,
           COALESCE(SUM(n) FILTER (WHERE trip_date IS NULL), 0) AS nul FROM d
    UNION ALL SELECT 2, 'hourly_trip_patterns',
           COUNT(*) FILTER (WHERE pickup_hour IS NOT NULL AND day_of_week IS NOT NULL AND n > 1),
           COALESCE(SUM(n) FILTER (WHERE pickup_hour IS NULL OR day_of_week IS NULL), 0) FROM h
    UNION ALL SELECT 3, 'monthly_summary',
           COUNT(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND n > 1),
           COALESCE(SUM(n) FILTER (WHERE year IS NULL OR month IS NULL), 0) FROM m
)
SELECT table_name, CAST(dup AS BIGINT) AS duplicate_keys, CAST(nul AS BIGINT) AS null_keys,
       dup = 0 AND nul = 0 AS passed
FROM r ORDER BY o
"""
)

TABLE_ROW_COUNTS_SQL = _q(
    """
SELECT 'daily_trip_summary' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM daily
UNION ALL SELECT 'hourly_trip_patterns', CAST(COUNT(*) AS BIGINT) FROM hourly
UNION ALL SELECT 'monthly_summary', CAST(COUNT(*) AS BIGINT) FROM monthly
"""
)

TRIP_TOTALS_AGREE_SQL = _q(
    """
, t AS (
    SELECT (SELECT COUNT(*) FROM processed) AS written,
           (SELECT COUNT(*) FROM staged) AS staged,
           (SELECT COALESCE(SUM(total_trips), 0) FROM daily) AS daily,
           (SELECT COALESCE(SUM(trip_count), 0) FROM hourly) AS hourly,
           (SELECT COALESCE(SUM(total_trips), 0) FROM monthly) AS monthly,
           (SELECT COUNT(*) FROM staged) AS headline
)
SELECT CAST(written AS BIGINT) AS written, CAST(staged AS BIGINT) AS staged, CAST(daily AS BIGINT) AS daily,
       CAST(hourly AS BIGINT) AS hourly, CAST(monthly AS BIGINT) AS monthly, CAST(headline AS BIGINT) AS headline,
       written = staged AND staged = daily AND daily = hourly AND hourly = monthly AND monthly = headline AS agree
FROM t
"""
)

CONFORM_SERVING_SQL = _q(
    """
SELECT trip_date, total_trips,
       CAST(CAST(avg_distance AS VARCHAR) AS DECIMAL(10, 2)) AS avg_distance,
       CAST(CAST(avg_duration_minutes AS VARCHAR) AS DECIMAL(10, 2)) AS avg_duration_minutes,
       CAST(CAST(avg_passengers AS VARCHAR) AS DECIMAL(10, 2)) AS avg_passengers,
       CAST(CAST(avg_speed AS VARCHAR) AS DECIMAL(10, 2)) AS avg_speed,
       high_speed_trips, long_distance_trips,
       CAST(CAST(min_distance AS VARCHAR) AS DECIMAL(10, 2)) AS min_distance,
       CAST(CAST(max_distance AS VARCHAR) AS DECIMAL(10, 2)) AS max_distance,
       CAST(CAST(min_duration AS VARCHAR) AS DECIMAL(10, 2)) AS min_duration,
       CAST(CAST(max_duration AS VARCHAR) AS DECIMAL(10, 2)) AS max_duration
FROM daily ORDER BY trip_date DESC
"""
)

TRIPS_BY_PICKUP_ZONE_SQL = _q(
    f"""
, z AS (SELECT pulocationid AS location_id, COUNT(*) AS trips, {mean2("trip_distance")} AS avg_distance,
               {sum2("total_amount")} AS revenue FROM processed GROUP BY 1)
SELECT z.location_id, l.borough, l.zone, CAST(z.trips AS BIGINT) AS trips, z.avg_distance, z.revenue
FROM z LEFT JOIN zone_lookup l ON l.location_id = z.location_id
ORDER BY z.location_id
"""
)

UNKNOWN_ZONE_TRIPS_SQL = _q(
    """
, e AS (SELECT pulocationid AS id, 1 AS pu, 0 AS dr FROM processed
        UNION ALL SELECT dolocationid, 0, 1 FROM processed)
SELECT id AS location_id, CAST(SUM(pu) AS BIGINT) AS as_pickup, CAST(SUM(dr) AS BIGINT) AS as_dropoff
FROM e WHERE id IS NOT NULL AND id NOT IN (SELECT location_id FROM zone_lookup)
GROUP BY id ORDER BY id
"""
)

BOROUGH_DAILY_DEMAND_SQL = _q(
    """
SELECT CAST(p.tpep_pickup_datetime AS DATE) AS trip_date, COALESCE(l.borough, 'Unknown') AS borough,
       CAST(COUNT(*) AS BIGINT) AS trips, SUM(p.passenger_count) AS passengers
FROM processed p LEFT JOIN zone_lookup l ON l.location_id = p.pulocationid
GROUP BY 1, 2 ORDER BY 1, 2
"""
)

ZONE_HOURLY_LOAD_SQL = _q(
    """
, h AS (SELECT pulocationid, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trips
        FROM processed GROUP BY 1, 2)
SELECT pulocationid, pickup_hour, CAST(trips AS BIGINT) AS trips,
       CAST(trips AS DOUBLE) / CAST(SUM(trips) OVER (PARTITION BY pulocationid) AS DOUBLE) AS share
FROM h ORDER BY pulocationid, pickup_hour
"""
)

ZONE_PAIR_FLOWS_SQL = _q(
    "SELECT pulocationid, dolocationid, CAST(COUNT(*) AS BIGINT) AS trips, "
    f"{mean_minutes2("trip_duration_minutes")} AS avg_duration, {mean2("fare_amount")} AS avg_fare "
    "FROM processed GROUP BY 1, 2 ORDER BY 1, 2"
)

TOP_ZONE_PAIRS_PER_MONTH_SQL = _q(
    """
, p AS (SELECT year, month, pulocationid, dolocationid, COUNT(*) AS trips FROM processed GROUP BY 1, 2, 3, 4),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month
                                   ORDER BY trips DESC, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST) AS rk
      FROM p)
SELECT year, month, CAST(rk AS INTEGER) AS rank, pulocationid, dolocationid, CAST(trips AS BIGINT) AS trips
FROM r WHERE rk <= 10 ORDER BY year, month, rk
"""
)

AIRPORT_TRIP_SHARE_SQL = _q(
    """
SELECT year, month, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE pulocationid IN (SELECT location_id FROM zone_lookup WHERE service_zone = 'Airports'))
            AS BIGINT) AS airport_trips,
       CAST(COUNT(*) FILTER (WHERE pulocationid IN (SELECT location_id FROM zone_lookup WHERE service_zone = 'Airports'))
            AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS airport_share
FROM processed GROUP BY 1, 2 ORDER BY 1, 2
"""
)

REVENUE_BY_PAYMENT_MONTH_SQL = _q(
    f"SELECT year, month, payment_type, CAST(COUNT(*) AS BIGINT) AS trips, {sum2("fare_amount")} AS fare, "
    f"{sum2("tip_amount")} AS tips, {sum2("tolls_amount")} AS tolls, {sum2("total_amount")} AS total "
    "FROM processed GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"
)

TIP_RATE_BY_HOUR_SQL = _q(
    """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS card_trips,
       CAST(COUNT(*) FILTER (WHERE tip_amount > 0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS tipped_share,
       AVG(tip_amount / fare_amount) AS mean_tip_rate
FROM processed WHERE payment_type = 1 AND fare_amount > 0
GROUP BY 1 ORDER BY 1
"""
)

FARE_RECONCILIATION_SQL = _q(
    """
, p AS (
    SELECT source_file, tpep_pickup_datetime, pulocationid, total_amount,
           COALESCE(fare_amount, 0) + COALESCE(extra, 0) + COALESCE(mta_tax, 0) + COALESCE(tip_amount, 0)
           + COALESCE(tolls_amount, 0) + COALESCE(improvement_surcharge, 0) + COALESCE(congestion_surcharge, 0)
           + COALESCE(airport_fee, 0) AS parts
    FROM processed
)
SELECT source_file, tpep_pickup_datetime, pulocationid, total_amount, parts, total_amount - parts AS gap
FROM p WHERE abs(total_amount - parts) > 0.01
"""
)

VENDOR_MONTHLY_SHARE_SQL = _q(
    """
, v AS (SELECT year, month, vendorid, COUNT(*) AS trips FROM processed GROUP BY 1, 2, 3)
SELECT year, month, vendorid, CAST(trips AS BIGINT) AS trips,
       CAST(trips AS DOUBLE) / CAST(SUM(trips) OVER (PARTITION BY year, month) AS DOUBLE) AS share
FROM v ORDER BY 1, 2, 3
"""
)

FARE_REGRESSION_MODEL_SQL = _q(
    """
, t AS (SELECT trip_distance AS x1, trip_duration_minutes AS x2, fare_amount AS y FROM processed
        WHERE fare_amount IS NOT NULL AND fare_amount > 0),
m AS (SELECT COUNT(*) AS n, AVG(x1) AS m1, AVG(x2) AS m2, AVG(y) AS my, VAR_POP(x1) AS s11, VAR_POP(x2) AS s22,
             COVAR_POP(x1, x2) AS s12, COVAR_POP(x1, y) AS s1y, COVAR_POP(x2, y) AS s2y, VAR_POP(y) AS syy FROM t),
b AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
                (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM m)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS per_mile, b2 AS per_minute, CAST(n AS BIGINT) AS rows,
       (b1 * s1y + b2 * s2y) / syy AS r2
FROM b
"""
)

DURATION_PERCENTILES_DAILY_SQL = _q(
    """
, r AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, trip_duration_minutes AS d,
               ROW_NUMBER() OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE) ORDER BY trip_duration_minutes) AS rn,
               COUNT(*) OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)) AS n
        FROM processed)
SELECT trip_date, CAST(MAX(n) AS BIGINT) AS trips,
       MAX(d) FILTER (WHERE rn = (n + 1) // 2) AS median_minutes,
       MAX(d) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_minutes
FROM r GROUP BY trip_date ORDER BY trip_date
"""
)

PENDING_FILES_SQL = _q(
    """
SELECT file_path, file_name, size_bytes FROM discovered
WHERE file_name NOT IN (SELECT regexp_extract(object_key, '[^/]*$') FROM landed_files)
ORDER BY file_path
"""
)

LAKE_INVENTORY_SQL = (
    "SELECT object_key, CAST(size_bytes AS DOUBLE) / 1048576 AS size_mib, last_modified FROM landed_files ORDER BY object_key"
)

LAKE_INVENTORY_TOTALS_SQL = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS object_count, "
    "COALESCE(CAST(SUM(size_bytes) AS DOUBLE) / 1048576, 0.0) AS total_size_mib FROM landed_files"
)

CLEAN_TRIPS_JOB_SQL = PROCESSED_TRIPS_SQL

SCAN_PARTITIONED_TRIPS_SQL = PROCESSED_TRIPS_SQL

BUILD_MARTS_JOB_SQL = TABLE_ROW_COUNTS_SQL

EXPORT_MARTS_CSV_SQL = TABLE_ROW_COUNTS_SQL

PUBLISH_SERVING_TABLES_SQL = TABLE_ROW_COUNTS_SQL

LOAD_CSV_TYPED_SQL = CONFORM_SERVING_SQL

CLEAN_TRIPS_LOCAL_JOB_SQL = """
WITH t AS (
    SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid, DOLocationID AS dolocationid,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee, source_file,
           (epoch(date_trunc('second', tpep_dropoff_datetime))
            - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
    FROM trip_records
)
SELECT *, CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0) ELSE 0 END
           AS avg_speed_mph,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM t
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL
  AND trip_distance > 0 AND trip_duration_minutes > 0 AND trip_duration_minutes < 1440 AND trip_distance < 100
  AND passenger_count IS NOT NULL AND passenger_count > 0 AND passenger_count <= 8
"""

INGEST_NEW_FILES_SQL = _q(
    """
, landed AS (SELECT DISTINCT regexp_extract(object_key, '[^/]*$') AS name FROM landed_files),
pending AS (SELECT file_name FROM discovered WHERE file_name NOT IN (SELECT name FROM landed)),
ok AS (SELECT file_name FROM pending WHERE file_name IN (SELECT source_file FROM conformed))
SELECT CAST((SELECT COUNT(*) FROM ok) AS BIGINT) AS succeeded,
       CAST((SELECT COUNT(*) FROM pending) - (SELECT COUNT(*) FROM ok) AS BIGINT) AS failed,
       CAST((SELECT COUNT(*) FROM discovered) - (SELECT COUNT(*) FROM pending) AS BIGINT) AS skipped
"""
)

# Every date has its first moment as an event, which carries over the trips under way at midnight.
PEAK_TRIPS_UNDER_WAY_SQL = (
    PROCESSED_TRIPS_CTE
    + """
, changes AS (
    SELECT tpep_pickup_datetime AS moment, 1 AS change FROM processed
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM processed
    UNION ALL SELECT DISTINCT date_trunc('day', tpep_dropoff_datetime)::TIMESTAMP, 0 FROM processed
),
running AS (
    SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS under_way FROM changes GROUP BY moment
)
SELECT moment::DATE AS trip_date, MAX(under_way)::BIGINT AS peak_trips, ARG_MIN(moment, (-under_way, moment)) AS peak_at
FROM running WHERE under_way > 0 GROUP BY 1
"""
)

_RAW_COLUMNS = {
    "double": "passenger_count trip_distance ratecodeid fare_amount extra mta_tax tip_amount tolls_amount "
    "improvement_surcharge total_amount congestion_surcharge airport_fee",
    "whole": "vendorid pulocationid dolocationid payment_type trip_type",
    "other": "tpep_pickup_datetime tpep_dropoff_datetime store_and_fwd_flag",
}


def _column_profile(name: str, kind: str) -> str:
    number = name if kind == "whole" else f"CASE WHEN NOT isnan({name}) THEN {name} END" if kind == "double" else "NULL"
    return f"""SELECT y AS file_year, '{name}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({name}) AS nulls,
        {f"COUNT(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0::BIGINT"} AS nans,
        COUNT(DISTINCT {name}) AS distinct_values,
        MIN({number})::DOUBLE AS min_value, MAX({number})::DOUBLE AS max_value FROM yearly GROUP BY y"""


PROFILE_RAW_COLUMNS_SQL = (
    PROCESSED_TRIPS_CTE
    + """, yearly AS (
    SELECT *, TRY_CAST(split_part(regexp_extract(source_file, '[^_]*$'), '-', 1) AS INTEGER) AS y FROM rows_read
)
"""
    + " UNION ALL ".join(_column_profile(name, kind) for kind, names in _RAW_COLUMNS.items() for name in names.split())
)


# The least stock covers the largest lack of vehicles after any moment of the date.
VEHICLES_NEEDED_BY_ZONE_SQL = (
    PROCESSED_TRIPS_CTE
    + """
, ends AS (
    SELECT pulocationid AS zone_id, tpep_pickup_datetime AS moment, 1 AS p, 0 AS d FROM processed
    UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 0, 1 FROM processed
),
swept AS (
    SELECT moment::DATE AS trip_date, zone_id, SUM(p) AS p, SUM(d) AS d,
           SUM(SUM(p) - SUM(d)) OVER (PARTITION BY zone_id, moment::DATE ORDER BY moment) AS missing
    FROM ends WHERE zone_id IS NOT NULL GROUP BY zone_id, moment
)
SELECT trip_date, zone_id, SUM(p)::BIGINT AS pickups, SUM(d)::BIGINT AS dropoffs,
       GREATEST(MAX(missing), 0)::BIGINT AS vehicles_needed
FROM swept GROUP BY 1, 2
"""
)

NEAR_REPEAT_TRIPS_SQL = _q(
    """
SELECT s.resend_id, COUNT(t.tpep_pickup_datetime)::BIGINT AS matches,
       ARG_MIN(t.tpep_pickup_datetime, (ABS(epoch_us(t.tpep_pickup_datetime) - epoch_us(s.tpep_pickup_datetime)), t.tpep_pickup_datetime))
           FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL) AS nearest_pickup
FROM trip_resends s LEFT JOIN rows_read t
  ON t.vendorid = s.VendorID AND t.pulocationid = s.PULocationID AND t.dolocationid = s.DOLocationID
 AND ABS(epoch_us(t.tpep_pickup_datetime) - epoch_us(s.tpep_pickup_datetime)) <= 120000000
 AND ABS(epoch_us(t.tpep_dropoff_datetime) - epoch_us(s.tpep_dropoff_datetime)) <= 120000000
GROUP BY s.resend_id
"""
)

PUBLISH_PRIVATE_TRIPS_SQL = _q(
    """
, named AS (
    SELECT t.*, COALESCE(p.borough, 'Unknown') AS pb, COALESCE(d.borough, 'Unknown') AS db
    FROM (SELECT DISTINCT * FROM processed) t
    LEFT JOIN zone_lookup p ON p.location_id = t.pulocationid LEFT JOIN zone_lookup d ON d.location_id = t.dolocationid
),
first_round AS (SELECT *, COUNT(*) OVER (PARTITION BY year, month, pulocationid, dolocationid) AS n1 FROM named),
second_round AS (SELECT *, COUNT(*) FILTER (WHERE n1 < 10) OVER (PARTITION BY year, month, pulocationid, db) AS n2 FROM first_round),
third_round AS (SELECT *, COUNT(*) FILTER (WHERE n1 < 10 AND n2 < 10) OVER (PARTITION BY year, month, pb, db) AS n3 FROM second_round),
dealt AS (
    SELECT *, CASE WHEN n1 >= 10 THEN 1 WHEN n2 >= 10 THEN 2 WHEN n3 >= 10 THEN 3 END AS detail FROM third_round
)
SELECT detail, year, month, CASE WHEN detail < 3 THEN pulocationid END AS pulocationid,
       CASE WHEN detail = 1 THEN dolocationid END AS dolocationid, pb AS pickup_borough, db AS dropoff_borough,
       COUNT(*)::BIGINT AS trips, AVG(trip_distance) AS avg_distance, AVG(trip_duration_minutes) AS avg_duration
FROM dealt WHERE detail IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
)

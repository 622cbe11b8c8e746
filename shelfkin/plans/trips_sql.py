"""DuckDB reference SQL for the trip queries."""

MINUTES = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7"
TARIFF_FARE = (
    f"if(isfinite(trip_distance), 2.5 + 2 * trip_distance + 0.4 * ({MINUTES}), NULL)"
)
VALID_TRIPS = """
    FROM (FROM taxi_trips WHERE COLUMNS(*) IS NOT NULL)
    WHERE fare_amount > 0 AND fare_amount < 1000 AND trip_distance > 0 AND trip_distance < 400"""
_TIME_FEATURES = f"""
    (isodow(tpep_pickup_datetime AT TIME ZONE 'UTC') - 1)::INT AS pickup_dow,
    hour(tpep_pickup_datetime AT TIME ZONE 'UTC')::INT AS pickup_hour, {MINUTES} AS trip_duration"""


def _utc(date: str) -> str:
    return f"TIMESTAMPTZ '{date} 00:00:00+00'"


def _floor_timestamp(timestamp_col: str, minutes: int) -> str:
    return f"(time_bucket(INTERVAL {minutes} MINUTES, {timestamp_col} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def _pickup_windows(trips_sql: str) -> str:
    return f"""
    SELECT zip, ending AS tpep_pickup_datetime, strftime(ending AT TIME ZONE 'UTC', '%Y-%m') AS yyyy_mm,
           avg(fare_amount)::FLOAT AS mean_fare_window_1h_pickup_zip, count(*)::INT AS count_trips_window_1h_pickup_zip
    FROM (SELECT pickup_zip AS zip, fare_amount,
                 {_floor_timestamp("tpep_pickup_datetime", 15)} + to_minutes(unnest([15, 30, 45, 60])) AS ending
          FROM ({trips_sql}))
    WHERE zip NOTNULL AND ending NOTNULL GROUP BY zip, ending"""


def dropoff_windows(trips_sql: str) -> str:
    return f"""
    SELECT zip, ending AS tpep_dropoff_datetime, strftime(ending AT TIME ZONE 'UTC', '%Y-%m') AS yyyy_mm,
           count(*)::INT AS count_trips_window_30m_dropoff_zip,
           (isodow(ending AT TIME ZONE 'America/New_York') >= 6)::INT AS dropoff_is_weekend
    FROM (SELECT dropoff_zip AS zip, {_floor_timestamp("tpep_dropoff_datetime", 30)} + INTERVAL 30 MINUTES AS ending
          FROM ({trips_sql}))
    WHERE zip NOTNULL AND ending NOTNULL GROUP BY zip, ending"""


PICKUP_FEATURES = _pickup_windows("FROM taxi_trips")

DROPOFF_FEATURES = dropoff_windows("FROM taxi_trips")

DROPOFF_FEATURES_DATE_RANGE = dropoff_windows(
    f"""FROM taxi_trips
    WHERE tpep_dropoff_datetime >= {_utc("2022-01-01")} AND tpep_dropoff_datetime < {_utc("2022-01-15")}"""
)

PICKUP_FEATURES_BACKFILL = f"""
    SELECT * FROM (
        SELECT *, 1 AS written_by_run
        FROM ({_pickup_windows(f"FROM taxi_trips WHERE received_at < {_utc('2022-03-01')}")})
        UNION ALL SELECT *, 2 FROM ({PICKUP_FEATURES}))
    WHERE (written_by_run = 2)
        = (tpep_pickup_datetime > {_utc("2022-02-22")} AND tpep_pickup_datetime <= {_utc("2022-03-15")})"""

FARE_TRAINING_SET_ASOF = f"""
    SELECT trip_id, fare_amount, mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip,
           count_trips_window_30m_dropoff_zip, dropoff_is_weekend
    FROM taxi_trips t
    ASOF LEFT JOIN ({PICKUP_FEATURES}) p
        ON t.pickup_zip = p.zip AND {_floor_timestamp("t.tpep_pickup_datetime", 15)} >= p.tpep_pickup_datetime
    ASOF LEFT JOIN ({DROPOFF_FEATURES}) d
        ON t.dropoff_zip = d.zip AND {_floor_timestamp("t.tpep_dropoff_datetime", 30)} >= d.tpep_dropoff_datetime"""

TRIP_TIME_FEATURES = f"SELECT trip_id, {_TIME_FEATURES} FROM taxi_trips"

TRIP_FEATURE_VECTORS = f"""
    WITH trips AS (SELECT trip_id, trip_distance, {_TIME_FEATURES} {VALID_TRIPS}),
    fitted AS (
        SELECT list_sort(list(DISTINCT pickup_hour)) AS seen_hours, list_sort(list(DISTINCT pickup_dow)) AS seen_days,
               avg(trip_distance) AS distance_mean, stddev_pop(trip_distance) AS distance_deviation,
               avg(trip_duration) AS duration_mean, stddev_pop(trip_duration) AS duration_deviation
        FROM trips)
    SELECT trip_id,
           list_transform(seen_hours, lambda h: (h = pickup_hour)::DOUBLE)
           || list_transform(seen_days, lambda d: (d = pickup_dow)::DOUBLE)
           || [coalesce((trip_distance - distance_mean) / nullif(distance_deviation, 0), 0),
               coalesce((trip_duration - duration_mean) / nullif(duration_deviation, 0), 0)] AS features
    FROM trips, fitted"""

PREDICT_FARES = f"""
    SELECT trip_id, {TARIFF_FARE} AS predicted_fare, predicted_fare::VARCHAR AS prediction, 1 AS model_version,
           TIMESTAMPTZ '2022-04-01 11:00:00+00' AS inference_timestamp
    FROM taxi_trips"""

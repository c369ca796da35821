-- The monthly share of trips with a reading above 8 Celsius; a pause of over an hour starts a new trip.
WITH paced AS (
    SELECT device_id, reading_ts_utc AS read_at, max(temp_c) AS temp_c,
        read_at - lag(read_at) OVER (PARTITION BY device_id ORDER BY read_at) AS pause
    FROM repaired_readings
    WHERE reading_ts_utc IS NOT NULL
    GROUP BY device_id, reading_ts_utc
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE) OVER (PARTITION BY device_id ORDER BY read_at) AS trip
    FROM paced
), trips AS (
    SELECT min(read_at) AS started_at, max(temp_c) AS peak
    FROM numbered GROUP BY device_id, trip HAVING count(temp_c) > 0
)
SELECT date_trunc('month', started_at)::DATE AS month, count(*) AS trips, count(*) FILTER (peak > 8) AS breached_trips,
    100 * breached_trips / count(*) AS breach_pct
FROM trips
GROUP BY 1

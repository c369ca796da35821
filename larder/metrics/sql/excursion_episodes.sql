-- Unbroken runs of a device's instants above 8 Celsius, at most an hour apart.
WITH instants AS (
    SELECT device_id, reading_ts_utc AS read_at, max(temp_c) AS peak,
        read_at - lag(read_at) OVER (PARTITION BY device_id ORDER BY read_at) AS pause
    FROM repaired_readings
    WHERE reading_ts_utc IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY device_id, reading_ts_utc
), numbered AS (
    SELECT *, count(*) FILTER (peak <= 8 OR pause > INTERVAL 60 MINUTE)
        OVER (PARTITION BY device_id ORDER BY read_at) AS breaks
    FROM instants
)
SELECT device_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS instants, max(peak) AS peak_c
FROM numbered
WHERE peak > 8
GROUP BY device_id, breaks

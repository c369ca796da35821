-- Each reading once across all files, with its first delivery.
SELECT
    * EXCLUDE (source_dt, source_path, temp_c),
    min(source_dt) AS source_dt,
    first(source_path ORDER BY source_dt, source_path) AS source_path,
    temp_c,
    count(*) AS copies,
    count(DISTINCT source_path) AS files
FROM repaired_readings
GROUP BY ALL

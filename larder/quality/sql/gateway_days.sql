-- Each gateway's readings on every day, within its own span, on which the feed has rows.
WITH spans AS (
    SELECT gateway_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM reefer_telemetry
    WHERE gateway_id IS NOT NULL
    GROUP BY gateway_id
)
SELECT gateway_id, dt, count(device_id) AS readings
FROM spans LEFT JOIN reefer_telemetry USING (gateway_id, dt)
WHERE dt IN (SELECT dt FROM reefer_telemetry)
GROUP BY ALL

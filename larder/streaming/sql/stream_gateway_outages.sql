-- Runs of silent days between a gateway's consecutive active days.
SELECT *, last_silent_day - first_silent_day + 1 AS silent_days,
    (SELECT count(DISTINCT dt) FROM reefer_telemetry WHERE dt BETWEEN first_silent_day
        AND last_silent_day) AS feed_active_days
FROM (
    SELECT gateway_id, dt + 1 AS first_silent_day,
        lead(dt) OVER (PARTITION BY gateway_id ORDER BY dt) - 1 AS last_silent_day
    FROM (SELECT DISTINCT gateway_id, dt FROM reefer_telemetry WHERE gateway_id IS NOT NULL)
)
WHERE first_silent_day <= last_silent_day

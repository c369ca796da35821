-- Days that differ from the manifest, silent gateways and the extent of the logs, when all files are readable.
WITH delivered AS (
    SELECT feed, day, count(*) AS delivered_rows
    FROM feed_rows
    WHERE feed IN ('pos_transactions', 'reefer_telemetry', 'wms_scan_events')
    GROUP BY ALL
)
SELECT CASE WHEN expected_rows IS NULL THEN 'UNEXPECTED' WHEN delivered_rows IS NULL THEN 'MISSING'
    ELSE 'MISMATCH' END AS finding,
    feed, NULL::VARCHAR AS gateway_id, day AS first_day, day AS last_day, expected_rows AS expected,
    ifnull(delivered_rows, 0) AS actual
FROM delivered FULL JOIN listed_days USING (feed, day)
WHERE expected IS DISTINCT FROM actual
UNION ALL SELECT 'GATEWAY_GAP', 'reefer_telemetry', gateway_id, dt, dt, NULL, 0 FROM entity_day_gaps
UNION ALL SELECT 'PRESENCE', feed, NULL, first_day, last_day, NULL, partitions FROM partition_presence

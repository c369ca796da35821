-- All checks that precede a build, with the default drift date and gateway probe.
SELECT *, 100 * found / nullif(total, 0) AS pct,
    if(check_name = 'manifest', if(found = total, 'OK', 'FAIL'), NULL) AS status
FROM (
    SELECT 'manifest', feed, expected_rows, actual_rows FROM manifest_feed_totals
    UNION ALL SELECT 'pre_drift', NULL, count(*), count(*) FILTER (ingest_date < '2025-10-01') FROM pos_transactions
    UNION ALL SELECT 'duplicates', NULL, total_rows, duplicate_rows FROM duplicate_profile
    UNION ALL SELECT 'null_unit', telemetry_vendor, "rows", null_rows FROM null_rate_by_group
    UNION ALL SELECT 'missing_conversion', NULL, master_keys, missing_keys FROM lookup_coverage
    UNION ALL SELECT 'conversion_rows', NULL, lookup_rows, lookup_keys FROM lookup_coverage
    UNION ALL
    SELECT 'gateway_volume', dt::VARCHAR, count(*), count(*) FILTER (gateway_id = 'GW-017') AS probed
    FROM reefer_telemetry
    GROUP BY dt
    HAVING dt BETWEEN '2026-02-09' AND '2026-02-14' AND probed > 0
) AS checks (check_name, subject, total, found)

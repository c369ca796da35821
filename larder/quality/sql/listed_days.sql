-- The rows that the manifest expects per event feed and day.
SELECT feed, if(feed = 'pos_transactions', try_strptime(partition_dir, 'ingest_date=%Y-%m-%d'),
    try_strptime(partition_dir, 'dt=%Y-%m-%d'))::DATE AS day,
    sum(row_count)::BIGINT AS expected_rows
FROM expected_partitions
WHERE feed IN ('pos_transactions', 'reefer_telemetry', 'wms_scan_events') AND day IS NOT NULL
GROUP BY ALL

-- Each event feed's rows against the manifest's total, when all files are readable.
SELECT feed, ifnull(listed, 0)::BIGINT AS expected_rows, ifnull(stored, 0) AS actual_rows,
    actual_rows - expected_rows AS difference, 0::BIGINT AS unreadable_files, if(difference = 0, 'OK', 'FAIL') AS status
FROM unnest(['pos_transactions', 'reefer_telemetry', 'wms_scan_events']) AS feeds (feed)
LEFT JOIN (SELECT feed, sum(row_count) AS listed FROM expected_partitions GROUP BY ALL) USING (feed)
LEFT JOIN (SELECT feed, count(*) AS stored FROM feed_rows GROUP BY ALL) USING (feed)

-- Raw against staged rows per staging table.
SELECT table_name, count(feed) AS raw_rows, row_count AS staged_rows, count(feed) - row_count AS duplicates_dropped
FROM layer_row_counts LEFT JOIN feed_rows ON 'stg_' || feed = table_name
WHERE layer = 'staging'
GROUP BY table_name, row_count

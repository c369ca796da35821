-- Till rows in the old layout and in the new.
SELECT day < '2025-10-01' AS pre_drift, count(*) AS "rows" FROM feed_rows WHERE feed = 'pos_transactions' GROUP BY ALL

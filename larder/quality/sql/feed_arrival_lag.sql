-- Rows per feed and days of delay, with the share that had arrived by then.
WITH lags AS (SELECT feed, (day - event_day)::INT AS lag_days, count(*) AS row_count FROM feed_rows GROUP BY ALL)
SELECT own.*, 100 * sum(other.row_count) FILTER (other.lag_days <= own.lag_days) / sum(other.row_count) AS arrived_pct
FROM lags AS own LEFT JOIN lags AS other ON other.feed = own.feed AND other.lag_days IS NOT NULL
GROUP BY ALL

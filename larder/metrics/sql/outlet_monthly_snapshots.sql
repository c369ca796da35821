-- Outlets and credit per channel at the start of each month.
SELECT taken_at::DATE AS snapshot_date, channel, count(*) AS outlets, sum(credit_limit) AS credit_limit_total
FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) AS snapshots (taken_at)
JOIN dim_outlet ON valid_from <= taken_at AND (is_current OR taken_at < valid_to)
GROUP BY ALL

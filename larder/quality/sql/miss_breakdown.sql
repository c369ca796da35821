-- Unmatched sale lines per master and reason.
SELECT master, count(reason) AS total_misses,
    count(*) FILTER (reason = 'never_in_dim') AS never_in_dim,
    count(*) FILTER (reason = 'no_time') AS no_time,
    count(*) FILTER (reason = 'before_first_version') AS before_first_version,
    count(*) FILTER (reason = 'after_last_version') AS after_last_version,
    count(*) FILTER (reason = 'in_gap') AS in_gap
FROM unnest(['outlet', 'product']) AS masters (master) LEFT JOIN unmatched_sale_lines USING (master)
GROUP BY master

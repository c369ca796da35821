-- Per channel, the weeks in which the rebuilt figure is above or below the published one.
SELECT channel, count(*) AS weeks_compared, count(*) FILTER (pct_diff > 0) AS weeks_above,
    count(*) FILTER (pct_diff < 0) AS weeks_below,
    min(pct_diff) AS min_pct_diff, max(pct_diff) AS max_pct_diff
FROM legacy_report_comparison
GROUP BY ALL

-- Changes between two known channels in the default reporting period.
SELECT outlet_code, previous.channel AS channel_before, version.channel AS channel_after,
    version.valid_from AS changed_at,
    version.is_current
FROM (
    SELECT outlet_code, unnest(history[:-2]) AS previous, unnest(history[2:]) AS version
    FROM (SELECT outlet_code, list(dim_outlet ORDER BY valid_from, version_seq) AS history FROM dim_outlet GROUP BY ALL)
)
WHERE channel_before <> channel_after AND changed_at BETWEEN '2025-07-01 00:00:00' AND '2026-02-28 00:00:00'

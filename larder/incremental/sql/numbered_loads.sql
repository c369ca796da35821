-- The default loads: each takes the arrival days from its start until before its stop.
SELECT * FROM (
    VALUES (1, DATE '-infinity', DATE '2025-12-01'), (2, '2025-12-01', '2026-02-01'), (3, '2026-02-01', 'infinity')
) AS loads (load_no, starts, stops)

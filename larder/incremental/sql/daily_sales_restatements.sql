-- The daily channel figures computed from scratch after each load, and their differences.
WITH lines AS (
    SELECT DISTINCT ON (load_no, txn_id, txn_line_no)
        load_no, outlet_code, try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') AS sold_at,
        unit_price::DECIMAL(24, 6) * ifnull(qty, quantity_units) AS value
    FROM pos_transactions JOIN numbered_loads ON ingest_date < stops
    ORDER BY load_no, txn_id, txn_line_no, sold_at NULLS LAST, ingest_date, source_path
), outlets AS (
    SELECT load_no, outlet_code, strptime(__op_ts, '%Y-%m-%dT%H:%M:%SZ') AS effective_at,
        last(if(__op = 'D', NULL, channel) ORDER BY __seq) AS channel
    FROM outlet_master JOIN numbered_loads ON extract_date < stops
    GROUP BY ALL
), figures AS (
    SELECT lines.load_no, (sold_at + to_minutes(330))::DATE AS business_date, channel,
        round(sum(value), 2)::DOUBLE AS gross,
        count(*) AS line_count
    FROM lines ASOF LEFT JOIN outlets
        ON lines.load_no = outlets.load_no AND lines.outlet_code = outlets.outlet_code AND sold_at >= effective_at
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT load_no, business_date, channel, gross AS gross_after_inr, line_count AS lines_after FROM figures
    UNION ALL BY NAME
    SELECT load_no + 1 AS load_no, business_date, channel, gross AS gross_before_inr, line_count AS lines_before
    FROM figures
)
SELECT load_no, business_date, channel,
    CASE WHEN lines_before IS NULL THEN 'INSERT' WHEN lines_after IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_type,
    gross_before_inr, gross_after_inr, lines_before, lines_after
FROM (
    SELECT load_no, business_date, channel, max(COLUMNS('gross_|lines_'))
    FROM sides SEMI JOIN numbered_loads USING (load_no)
    GROUP BY ALL
)
WHERE gross_before_inr IS DISTINCT FROM gross_after_inr OR lines_before IS DISTINCT FROM lines_after

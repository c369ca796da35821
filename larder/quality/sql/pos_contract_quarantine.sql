-- Till lines per file that break the feed's documented form.
SELECT txn_id, txn_line_no, source_path, ingest_date, count(*) AS copies,
    concat_ws(
        ',',
        if(try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') IS NULL, 'time', NULL),
        if(outlet_code IS NULL, 'outlet', NULL),
        if(sku_code IS NULL, 'sku', NULL),
        if(qty IS NULL AND quantity_units IS NULL, 'quantity', NULL),
        if(unit_price IS NULL, 'price', NULL),
        if(channel IN ('GT', 'MT', 'HORECA', 'ECOM'), NULL, 'channel'),
        if(uom NOT IN ('EA', 'CS'), 'uom', NULL)
    ) AS reasons
FROM pos_transactions
WHERE reasons <> ''
GROUP BY ALL

-- Each sale line set against all versions of its outlet and of its product; kept if none is valid.
WITH tests AS (
    SELECT txn_id, txn_line_no, unnest(['outlet', 'product']) AS master, unnest([outlet_code, sku_code]) AS code,
        event_ts_utc, source_path
    FROM stg_pos_transactions
), versions (master, code, starts, ends) AS (
    SELECT 'outlet', outlet_code, valid_from, ifnull(valid_to, 'infinity') FROM dim_outlet
    UNION ALL SELECT 'product', sku_code, valid_from, ifnull(valid_to, 'infinity') FROM dim_product
)
SELECT tests.* EXCLUDE (source_path),
    CASE
        WHEN count(starts) = 0 THEN 'never_in_dim'
        WHEN count(event_ts_utc) = 0 THEN 'no_time'
        WHEN bool_and(event_ts_utc < starts) THEN 'before_first_version'
        WHEN bool_and(event_ts_utc >= ends) THEN 'after_last_version'
        ELSE 'in_gap'
    END AS reason,
    source_path
FROM tests LEFT JOIN versions USING (master, code)
GROUP BY ALL
HAVING count(*) FILTER (starts <= event_ts_utc AND event_ts_utc < ends) = 0

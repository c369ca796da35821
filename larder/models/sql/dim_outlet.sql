-- Each outlet record that is not a delete, valid until the earliest record that follows it.
SELECT
    * EXCLUDE (__op, __op_ts, __seq, extract_date),
    strptime(__op_ts, '%Y-%m-%dT%H:%M:%SZ') AS valid_from,
    min(valid_from) OVER later AS valid_to,
    count(*) OVER later = 0 AS is_current,
    __seq AS version_seq
FROM outlet_master
WINDOW later AS (PARTITION BY outlet_code ORDER BY __op_ts, __seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY __op IN ('I', 'U')

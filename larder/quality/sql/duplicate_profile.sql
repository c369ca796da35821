-- Till rows beyond the first of their line.
SELECT count(*) AS total_rows, total_rows - count(DISTINCT (txn_id, txn_line_no)) AS duplicate_rows,
    round(10000 * duplicate_rows / nullif(total_rows, 0)) / 100 AS duplicate_pct
FROM pos_transactions

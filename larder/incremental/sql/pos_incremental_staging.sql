-- Staged till lines, with the load that first brought each and the one whose copy counts.
SELECT line.*,
    (SELECT max(load_no) FROM numbered_loads WHERE starts <= first_arrival) AS first_load,
    (SELECT max(load_no) FROM numbered_loads WHERE starts <= line.ingest_date) AS kept_load
FROM stg_pos_transactions AS line
NATURAL JOIN (SELECT txn_id, txn_line_no, min(ingest_date) AS first_arrival FROM pos_transactions GROUP BY ALL)

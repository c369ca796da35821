-- The outlet history, with the load that brought each version.
SELECT dim_outlet.*, load_no AS first_load
FROM dim_outlet
NATURAL JOIN (SELECT outlet_code, __seq AS version_seq, extract_date FROM outlet_master)
JOIN numbered_loads ON starts <= extract_date AND extract_date < stops

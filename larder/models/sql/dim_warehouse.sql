-- The site master as given.
SELECT * FROM warehouse_master

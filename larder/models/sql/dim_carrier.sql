-- The haulier master as given.
SELECT * FROM carrier_master

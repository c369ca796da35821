-- The fiscal calendar as given.
SELECT * REPLACE (is_weekend <> 0 AS is_weekend) FROM fiscal_calendar

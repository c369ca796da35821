-- Repaired readings without the copies inside a file.
SELECT DISTINCT * FROM repaired_readings

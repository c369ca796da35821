-- Sale lines without a valid outlet version, by reason.
SELECT * FROM miss_breakdown WHERE master = 'outlet'

-- Sale lines without a valid product version, by reason.
SELECT * FROM miss_breakdown WHERE master = 'product'

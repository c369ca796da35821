-- The three findings as one row per measure.
SELECT topic, vendor, measure, value::DOUBLE AS value
FROM (
    SELECT master AS topic, NULL AS vendor, measure, value
    FROM miss_breakdown UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE master)))
    UNION ALL
    SELECT 'cold_chain', NULL, *
    FROM excursion_naive_vs_normalized UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vendor', * FROM excursion_by_vendor UNPIVOT (value FOR measure IN (readings, naive_pct, normalized_pct))
    UNION ALL
    SELECT 'scans', NULL, * FROM event_linkage_check UNPIVOT (value FOR measure IN (COLUMNS(*)))
)

-- Joined laterally: the p95 of the list `sorted`, and the values one percent of ranks to each side.
SELECT
    len(sorted) AS sample_count,
    sorted[(95 * len(sorted) + 99) // 100] AS exact_p95,
    sorted[(94 * len(sorted) + 99) // 100] AS percentile95_low,
    sorted[(96 * len(sorted) + 99) // 100] AS percentile95_high

SELECT
    dataset, column_name,
    len(entries) AS rows_checked,
    len([value FOR value IN list_distinct(entries) IF if(
        column_name = 'risk_tier',
        value NOT IN ('low', 'medium', 'high', 'very_high'),
        value NOT IN ('no_icd10_mapping', 'hcc_captured', 'missing_hcc_vs_history', 'review_needed')
    )]) AS failures,
    concat(array_to_string(list_sort(list_distinct(entries)), ', ')) AS values_found
FROM tested_values
WHERE column_name IN ('risk_tier', 'leakage_reason')

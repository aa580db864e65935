SELECT *, failures = 0 AS passed
FROM (
    SELECT dataset, column_name, 'not_null' AS test, failures FROM check_not_null
    UNION ALL SELECT dataset, column_name, 'unique', failures FROM check_unique
    UNION ALL SELECT dataset, column_name, 'accepted_values', failures FROM check_accepted_values
    UNION ALL SELECT dataset, column_name, 'pattern', failures FROM check_code_patterns
    UNION ALL SELECT dataset, column_name, 'lower_bound', failures FROM check_lower_bounds
    UNION ALL
    SELECT 'claim_cost_by_diagnosis', '', 'cost_reconciliation', if(passed, 0, 1)
    FROM check_cost_reconciliation
    UNION ALL
    SELECT 'diagnoses_with_hcc', '', 'orphan_beneficiaries', count(*)
    FROM check_orphan_beneficiaries
    UNION ALL
    SELECT 'claim_diagnoses', '', 'claim_count_growth', if(passed, 0, 1)
    FROM check_claim_count_growth
)

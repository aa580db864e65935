SELECT
    dataset,
    CASE
        WHEN dataset LIKE 'staged%' THEN 'staging'
        WHEN dataset IN (
            'patient_risk_scores', 'high_cost_conditions', 'diagnosis_category_summary',
            'risk_tier_cohorts', 'revenue_leakage_flags'
        ) THEN 'marts'
        ELSE 'intermediate'
    END AS layer,
    row_count,
    count(*) AS tests_run,
    count(*) FILTER (NOT passed) AS tests_failed
FROM run_data_tests
JOIN (SELECT DISTINCT dataset, rows_checked AS row_count FROM check_not_null) USING (dataset)
WHERE dataset <> 'icd9_to_icd10_gem'
GROUP BY ALL

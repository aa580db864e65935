SELECT
    beneficiary_id, sex_code, race_code, birth_date,
    (2010 - year(birth_date))::INTEGER AS age_years,
    coalesce(len(ranked), 0) AS unique_hcc_count,
    unique_hcc_count::DOUBLE AS hcc_component_score,
    (
        if(age_years >= 85, 0.20, if(age_years >= 75, 0.10, 0)) + if(sex_code = '2', 0.05, 0)
    )::DOUBLE AS demographic_adjustment,
    round(unique_hcc_count + demographic_adjustment, 2) AS total_hcc_score,
    CASE
        WHEN total_hcc_score < 0.5 THEN 'low'
        WHEN total_hcc_score < 1.5 THEN 'medium'
        WHEN total_hcc_score < 3.0 THEN 'high'
        ELSE 'very_high'
    END AS risk_tier,
    concat(array_to_string(ranked[:3], ', ')) AS top_hccs
FROM staged_beneficiaries
LEFT JOIN (
    SELECT beneficiary_id, list(hcc_category ORDER BY diagnosis_rows DESC, hcc_category) AS ranked
    FROM category_counts
    GROUP BY ALL
) USING (beneficiary_id)

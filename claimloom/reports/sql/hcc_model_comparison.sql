SELECT
    model,
    risk_tier AS v28_tier,
    CASE
        WHEN coalesce(categories, 0) + demographic_adjustment < 0.5 THEN 'low'
        WHEN coalesce(categories, 0) + demographic_adjustment < 1.5 THEN 'medium'
        WHEN coalesce(categories, 0) + demographic_adjustment < 3.0 THEN 'high'
        ELSE 'very_high'
    END AS model_tier,
    count(*) AS beneficiaries,
    avg(coalesce(categories, 0) - unique_hcc_count) AS avg_score_change
FROM (
    SELECT *, unnest([
        'cms_hcc_esrd_v21', 'cms_hcc_esrd_v24', 'cms_hcc_v22', 'cms_hcc_v24',
        'rxhcc_v05', 'rxhcc_v08'
    ]) AS model
    FROM patient_risk_scores
)
LEFT JOIN (
    SELECT beneficiary_id, model, count(DISTINCT category) AS categories
    FROM diagnoses_with_hcc
    UNPIVOT (category FOR model IN (COLUMNS('hcc.*_v\d+')))
    WHERE category <> ''
    GROUP BY ALL
) USING (beneficiary_id, model)
GROUP BY ALL

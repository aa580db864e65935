SELECT
    md5(concat(risk_tier, '|', sex_code, '|', race_code, '|', age_band)) AS cohort_id,
    risk_tier, sex_code, race_code, age_band,
    count(*) AS beneficiary_count,
    avg(total_hcc_score) AS avg_total_hcc_score,
    min(total_hcc_score) AS min_total_hcc_score,
    max(total_hcc_score) AS max_total_hcc_score
FROM patient_risk_scores
JOIN (
    VALUES (-9999, 17, '00-17'), (18, 34, '18-34'), (35, 49, '35-49'), (50, 64, '50-64'),
        (65, 74, '65-74'), (75, 84, '75-84'), (85, 9999, '85+')
) AS bands (youngest, oldest, age_band) ON coalesce(age_years, 85) BETWEEN youngest AND oldest
GROUP BY ALL

WITH coded AS (
    SELECT DISTINCT beneficiary_id, year(claim_thru_date) AS year, cms_hcc_v28 AS category
    FROM diagnoses_with_hcc
    WHERE cms_hcc_v28 <> ''
),
weighted AS (
    SELECT *, (
        SELECT max(try_cast(hcc_coefficient AS DECIMAL(38, 6)))
        FROM hcc_coefficients
        WHERE payment_year = year::VARCHAR AND hcc_category = category
    ) AS weight
    FROM coded
)
SELECT
    beneficiary_id,
    year::INTEGER AS payment_year,
    count(category) AS unique_hcc_count,
    count(category) - count(weight) AS defaulted_hcc_count,
    (coalesce(sum(weight), 0) + defaulted_hcc_count)::DECIMAL(38, 6) AS hcc_component_score,
    (
        if(year - year(birth_date) >= 85, 0.2, if(year - year(birth_date) >= 75, 0.1, 0))
        + if(sex_code = '2', 0.05, 0)
    )::DECIMAL(38, 6) AS demographic_adjustment,
    hcc_component_score + demographic_adjustment AS total_hcc_score,
    if(total_hcc_score < 0.5, 'low',
        if(total_hcc_score < 1.5, 'medium',
            if(total_hcc_score < 3, 'high', 'very_high'))) AS risk_tier
FROM (SELECT *, unnest(range(2008, 2011)) AS year FROM staged_beneficiaries)
LEFT JOIN weighted USING (beneficiary_id, year)
WHERE beneficiary_id IS NOT NULL AND coalesce(year(death_date) >= year, true)
GROUP BY beneficiary_id, year, birth_date, sex_code

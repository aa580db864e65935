WITH followed AS (
    SELECT
        (year(claim_thru_date) + 1)::INTEGER AS gap_year,
        cms_hcc_v28 AS hcc_category,
        count(DISTINCT beneficiary_id) AS beneficiaries
    FROM diagnoses_with_hcc
    JOIN staged_beneficiaries USING (beneficiary_id)
    WHERE cms_hcc_v28 <> '' AND gap_year IN (2009, 2010)
        AND coalesce(year(death_date) >= gap_year, true)
    GROUP BY ALL
),
lost AS (
    SELECT gap_year, hcc_category, count(*) AS gaps FROM hcc_recapture_gaps GROUP BY ALL
),
published AS (
    SELECT
        payment_year, hcc_category AS category,
        max(try_cast(hcc_coefficient AS DECIMAL(38, 6))) AS weight
    FROM hcc_coefficients
    GROUP BY ALL
)
SELECT
    gap_year, hcc_category, beneficiaries,
    beneficiaries - coalesce(gaps, 0) AS recaptured,
    floor(recaptured * 1e4 / beneficiaries + 0.5) / 1e4 AS recapture_rate,
    coalesce(weight, 1) AS hcc_coefficient,
    coalesce(weight, 1) * coalesce(gaps, 0) AS score_at_stake
FROM followed
LEFT JOIN lost USING (gap_year, hcc_category)
LEFT JOIN published ON payment_year = gap_year::VARCHAR AND category = hcc_category

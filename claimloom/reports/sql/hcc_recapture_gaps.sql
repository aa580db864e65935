WITH coded AS (
    SELECT
        beneficiary_id,
        (year(claim_thru_date) + 1)::INTEGER AS gap_year,
        cms_hcc_v28 AS hcc_category,
        count(DISTINCT claim_pk) AS prior_year_claims,
        max(claim_thru_date) AS last_coded_date
    FROM diagnoses_with_hcc
    WHERE cms_hcc_v28 <> ''
    GROUP BY ALL
)
SELECT coded.*
FROM coded
JOIN staged_beneficiaries USING (beneficiary_id)
WHERE gap_year IN (2009, 2010)
    AND coalesce(year(death_date) >= gap_year, true)
    AND NOT EXISTS (
        SELECT 1
        FROM coded AS later
        WHERE later.beneficiary_id = coded.beneficiary_id
            AND later.hcc_category = coded.hcc_category
            AND later.gap_year = coded.gap_year + 1
    )

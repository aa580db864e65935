SELECT *
FROM (
    SELECT DISTINCT
        beneficiary_id,
        year(claim_thru_date)::INTEGER AS payment_year,
        cms_hcc_v28 AS hcc_category,
        claim_type, claim_id, claim_thru_date
    FROM diagnoses_with_hcc
    WHERE beneficiary_id IS NOT NULL AND claim_thru_date IS NOT NULL AND cms_hcc_v28 <> ''
)
QUALIFY count(*) OVER (PARTITION BY beneficiary_id, payment_year, hcc_category) = 1

WITH claims AS (
    SELECT
        claim_type, beneficiary_id, claim_id, claim_from_date,
        bool_or(has_icd9_to_icd10_map) AND NOT bool_or(has_hcc_match) AS could_leak,
        list(concat(cms_hcc_v28)) AS billed
    FROM diagnoses_with_hcc
    GROUP BY ALL
),
sightings AS (
    SELECT DISTINCT beneficiary_id AS seen_for, claim_thru_date AS seen_on, cms_hcc_v28 AS category
    FROM diagnoses_with_hcc
    WHERE cms_hcc_v28 <> ''
)
SELECT
    claim_type, beneficiary_id, claim_id, claim_from_date,
    count(DISTINCT missing) AS missing_hcc_count,
    concat(string_agg(DISTINCT missing, ', ' ORDER BY missing)) AS missing_hcc_categories,
    could_leak AND missing_hcc_count > 0 AS is_potential_revenue_leakage
FROM (
    SELECT claims.*, CASE WHEN NOT list_contains(billed, category) THEN category END AS missing
    FROM claims
    LEFT JOIN sightings
        ON seen_for = beneficiary_id
        AND seen_on >= claim_from_date - 365 AND seen_on < claim_from_date
)
GROUP BY claim_type, beneficiary_id, claim_id, claim_from_date, could_leak

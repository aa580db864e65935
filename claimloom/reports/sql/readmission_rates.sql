WITH dated AS (
    SELECT * FROM staged_inpatient_claims
    WHERE beneficiary_id <> '' AND claim_from_date <= claim_thru_date
)
SELECT
    coalesce(ccsr_category_1, 'UNMAPPED') AS ccsr_category,
    count(*) AS stays,
    count(*) FILTER (came_back) AS readmissions,
    floor(readmissions * 1e4 / stays + 0.5) / 1e4 AS readmission_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1
        FROM dated AS later
        WHERE later.beneficiary_id = earlier.beneficiary_id
            AND later.claim_from_date - earlier.claim_thru_date BETWEEN 1 AND 30
    ) AS came_back
    FROM dated AS earlier
) AS stay
LEFT JOIN diagnoses_with_ccsr AS principal
    ON principal.claim_type = 'inpatient'
    AND principal.diagnosis_position = 'ICD9_DGNS_CD_1'
    AND principal.beneficiary_id = stay.beneficiary_id
    AND principal.claim_id IS NOT DISTINCT FROM stay.claim_id
GROUP BY 1

SELECT
    claim.claim_type,
    CASE
        WHEN principal.claim_type IS NULL THEN 'NO_DIAGNOSIS'
        WHEN trim(category, ' ') <> '' THEN category
        ELSE 'UNMAPPED'
    END AS default_category,
    count(*) AS claims,
    count(DISTINCT claim.beneficiary_id) AS beneficiaries,
    coalesce(sum(claim.claim_payment_amount), 0) AS total_payment,
    avg(claim.claim_payment_amount) AS avg_payment
FROM staged_claims AS claim
LEFT JOIN (
    SELECT *, if(claim_type = 'inpatient', default_ccsr_category_ip, default_ccsr_category_op)
        AS category
    FROM diagnoses_with_ccsr
    WHERE diagnosis_position = 'ICD9_DGNS_CD_1'
) AS principal
    ON principal.claim_type = claim.claim_type
    AND principal.beneficiary_id IS NOT DISTINCT FROM claim.beneficiary_id
    AND principal.claim_id IS NOT DISTINCT FROM claim.claim_id
GROUP BY ALL

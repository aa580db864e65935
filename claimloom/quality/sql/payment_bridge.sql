SELECT
    claim_type,
    count(*) FILTER (step = 'raw') AS raw_rows,
    coalesce(sum(paid) FILTER (step = 'raw'), 0) AS raw_amount,
    count(*) FILTER (step = 'staged') AS staged_claims,
    coalesce(sum(paid) FILTER (step = 'staged'), 0) AS staged_amount,
    raw_amount - staged_amount AS dropped_amount,
    count(*) FILTER (step = 'uncoded') AS uncoded_claims,
    coalesce(sum(paid) FILTER (step = 'uncoded'), 0) AS uncoded_amount,
    coalesce(sum(cost), 0) AS allocated_amount,
    (staged_amount - uncoded_amount)::DECIMAL(38, 6) - allocated_amount AS residual_amount
FROM (
    SELECT unnest(['inpatient', 'outpatient']) AS claim_type
    UNION ALL BY NAME
    SELECT claim_type, 'raw' AS step, claim_payment_amount AS paid FROM typed_claims
    UNION ALL BY NAME
    SELECT claim_type, 'staged' AS step, claim_payment_amount AS paid FROM staged_claims
    UNION ALL BY NAME
    SELECT claim_type, 'uncoded' AS step, claim_payment_amount AS paid
    FROM staged_claims AS claim
    ANTI JOIN claim_diagnoses AS coded
        ON coded.claim_type = claim.claim_type
        AND coded.beneficiary_id IS NOT DISTINCT FROM claim.beneficiary_id
        AND coded.claim_id IS NOT DISTINCT FROM claim.claim_id
    UNION ALL BY NAME
    SELECT claim_type, cost FROM diagnosis_facts
)
WHERE claim_type <> 'carrier'
GROUP BY claim_type

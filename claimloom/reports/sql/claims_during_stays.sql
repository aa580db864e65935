SELECT
    claim.claim_type, claim.beneficiary_id, claim.claim_id, claim.claim_from_date,
    claim.claim_payment_amount,
    count(*) OVER same_claim AS stays,
    stay.claim_id AS stay_claim_id,
    stay.claim_from_date AS stay_from_date,
    stay.claim_thru_date AS stay_thru_date,
    coalesce(claim.prvdr_num <> '' AND claim.prvdr_num = stay.prvdr_num, false) AS same_provider
FROM staged_claims AS claim
JOIN staged_claims AS stay
    ON stay.beneficiary_id = claim.beneficiary_id
    AND stay.claim_from_date < claim.claim_from_date
    AND claim.claim_from_date < stay.claim_thru_date
WHERE claim.claim_type <> 'carrier' AND stay.claim_type = 'inpatient' AND claim.beneficiary_id <> ''
WINDOW same_claim AS (PARTITION BY claim.claim_type, claim.beneficiary_id, claim.claim_id)
QUALIFY row_number() OVER (same_claim ORDER BY stay.claim_from_date, stay.claim_id NULLS LAST) = 1

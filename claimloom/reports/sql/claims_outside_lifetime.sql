SELECT
    claim_type, beneficiary_id, claim_id,
    if(claim_type = 'carrier', prf_physn_npi_1, prvdr_num) AS provider_id,
    claim_from_date, claim_payment_amount,
    if(claim_from_date > death_date, 'after_death', 'before_birth') AS reason,
    if(reason = 'after_death', claim_from_date - death_date, birth_date - claim_from_date)::INTEGER
        AS days_outside
FROM staged_claims
JOIN staged_beneficiaries USING (beneficiary_id)
WHERE claim_from_date > death_date OR claim_from_date < birth_date

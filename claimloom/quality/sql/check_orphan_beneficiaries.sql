SELECT DISTINCT beneficiary_id
FROM claim_diagnoses
ANTI JOIN staged_beneficiaries USING (beneficiary_id)

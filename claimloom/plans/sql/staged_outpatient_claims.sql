SELECT
    * EXCLUDE (claim_type, prf_physn_npi_1, hcpcs_cd_1),
    segment AS claim_segment,
    icd9_dgns_cd_1 AS primary_icd9_diagnosis_code
FROM staged_claims
WHERE claim_type = 'outpatient'

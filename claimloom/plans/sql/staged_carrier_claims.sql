SELECT
    * EXCLUDE (claim_type, claim_payment_amount, segment, prvdr_num, clm_pmt_amt, at_physn_npi,
        admtng_icd9_dgns_cd, icd9_dgns_cd_9, icd9_dgns_cd_10),
    icd9_dgns_cd_1 AS primary_icd9_diagnosis_code
FROM staged_claims
WHERE claim_type = 'carrier'

-- Every raw claim row of the three types with its typed columns.
SELECT
    md5(concat(desynpuf_id, '|', clm_id, if(claim_type = 'carrier', '', concat('|', segment))))
        AS claim_pk,
    desynpuf_id AS beneficiary_id,
    clm_id AS claim_id,
    CASE WHEN regexp_full_match(clm_from_dt, '[0-9]{8}') AND clm_from_dt >= '0001'
        THEN try_strptime(clm_from_dt, '%Y%m%d')::DATE END AS claim_from_date,
    CASE WHEN regexp_full_match(clm_thru_dt, '[0-9]{8}') AND clm_thru_dt >= '0001'
        THEN try_strptime(clm_thru_dt, '%Y%m%d')::DATE END AS claim_thru_date,
    CASE WHEN regexp_full_match(clm_pmt_amt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(clm_pmt_amt) AS DECIMAL(38, 0)) END AS claim_payment_amount,
    *,
    list_transform(
        [clm_thru_dt, clm_from_dt, segment, prvdr_num, clm_pmt_amt, at_physn_npi,
            admtng_icd9_dgns_cd, icd9_dgns_cd_1, icd9_dgns_cd_2, icd9_dgns_cd_3, icd9_dgns_cd_4,
            icd9_dgns_cd_5, icd9_dgns_cd_6, icd9_dgns_cd_7, icd9_dgns_cd_8, icd9_dgns_cd_9,
            icd9_dgns_cd_10, prf_physn_npi_1, hcpcs_cd_1],
        lambda cell: coalesce('+' || cell, '')
    ) AS version
FROM (
    SELECT 'inpatient' AS claim_type, * FROM claims_inpatient
    UNION ALL BY NAME
    SELECT 'outpatient' AS claim_type, * FROM claims_outpatient
    UNION ALL BY NAME
    SELECT 'carrier' AS claim_type, * FROM claims_carrier
)

SELECT
    COLUMNS('^(claim|diagnosis)_'), beneficiary_id, mapped_icd10_code,
    has_ccsr_match, has_hcc_match, ccsr_category_1, cms_hcc_v28, allocated_claim_cost
FROM diagnosis_facts
